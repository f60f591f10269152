-- Raw rows that can be stored, with their key and the columns the oracle
-- queries below need; used as a common table by them.
WITH c AS (
  SELECT line_no,
         substr(md5(Date || '|' || lower(regexp_replace(RedFighter, '^\s+|\s+$', '', 'g'))
                         || '|' || lower(regexp_replace(BlueFighter, '^\s+|\s+$', '', 'g'))), 1, 12) AS fight_id,
         CAST(CASE WHEN regexp_full_match(trim(Date), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(Date), '%Y-%m-%d')
                   WHEN regexp_full_match(trim(Date), '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(trim(Date), '%m/%d/%Y')
              END AS DATE) AS event_date,
         CASE WHEN trim(RedFighter) <> '' THEN RedFighter END AS red_fighter,
         CASE WHEN trim(BlueFighter) <> '' THEN BlueFighter END AS blue_fighter,
         nullif(trim(Winner), '') AS winner,
         CASE WHEN trim(WeightClass) <> '' THEN WeightClass END AS weight_class,
         try_cast(round(try_cast(trim(NumberOfRounds) AS DOUBLE)) AS INTEGER) AS number_of_rounds,
         try_cast(regexp_replace(trim(RedOdds), '^\+', '') AS DOUBLE) AS red_odds,
         try_cast(regexp_replace(trim(BlueOdds), '^\+', '') AS DOUBLE) AS blue_odds,
         Finish AS finish,
         try_cast(round(try_cast(trim(FinishRound) AS DOUBLE)) AS SMALLINT) AS finish_round,
         coalesce(lower(trim(TitleBout)) IN ('true', '1'), false) AS title_bout
  FROM fight_history_raw
), i AS (
  SELECT *,
         CASE WHEN red_odds > 0 THEN 100.0 / (red_odds + 100.0) ELSE abs(red_odds) / (abs(red_odds) + 100.0) END AS ri,
         CASE WHEN blue_odds > 0 THEN 100.0 / (blue_odds + 100.0) ELSE abs(blue_odds) / (abs(blue_odds) + 100.0) END AS bi
  FROM c
), c2 AS (
  SELECT * EXCLUDE (ri, bi),
         CASE WHEN ri + bi > 0 THEN ri / (ri + bi) END AS red_imp_prob,
         CASE WHEN ri + bi > 0 THEN bi / (ri + bi) END AS blue_imp_prob
  FROM i
)
SELECT * FROM c2
WHERE event_date IS NOT NULL AND red_fighter IS NOT NULL AND blue_fighter IS NOT NULL
  AND winner IS NOT NULL AND weight_class IS NOT NULL AND number_of_rounds IS NOT NULL
