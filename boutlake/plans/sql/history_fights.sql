-- The typed fights table (one row per key, first storable row in file
-- order), with the columns the feature and fighter statements read.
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
         CAST(CASE WHEN lower(trim(Winner)) = 'red' THEN 1 ELSE 0 END AS TINYINT) AS label,
         CASE WHEN trim(WeightClass) <> '' THEN WeightClass END AS weight_class,
         coalesce(CASE WHEN trim(Gender) <> '' THEN Gender END, 'MALE') AS gender,
         try_cast(round(try_cast(trim(NumberOfRounds) AS DOUBLE)) AS INTEGER) AS number_of_rounds,
         coalesce(lower(trim(TitleBout)) IN ('true', '1'), false) AS title_bout,
         coalesce(lower(trim(EmptyArena)) IN ('true', '1'), false) AS empty_arena,
         try_cast(regexp_replace(trim(RedOdds), '^\+', '') AS DOUBLE) AS red_odds,
         try_cast(regexp_replace(trim(BlueOdds), '^\+', '') AS DOUBLE) AS blue_odds,
         Finish AS finish,
         try_cast(round(try_cast(trim(FinishRound) AS DOUBLE)) AS SMALLINT) AS finish_round,
         try_cast(round(try_cast(trim(RMatchWCRank) AS DOUBLE)) AS SMALLINT) AS r_match_wc_rank,
         try_cast(round(try_cast(trim(BMatchWCRank) AS DOUBLE)) AS SMALLINT) AS b_match_wc_rank,
         try_cast(round(try_cast(trim(RedWins) AS DOUBLE)) AS SMALLINT) AS red_wins,
         try_cast(round(try_cast(trim(RedLosses) AS DOUBLE)) AS SMALLINT) AS red_losses,
         try_cast(round(try_cast(trim(RedCurrentWinStreak) AS DOUBLE)) AS SMALLINT) AS red_current_win_streak,
         try_cast(round(try_cast(trim(RedCurrentLoseStreak) AS DOUBLE)) AS SMALLINT) AS red_current_lose_streak,
         try_cast(round(try_cast(trim(RedWinsByKO) AS DOUBLE)) AS SMALLINT) AS red_wins_ko,
         try_cast(round(try_cast(trim(RedWinsBySubmission) AS DOUBLE)) AS SMALLINT) AS red_wins_sub,
         try_cast(round(try_cast(trim(RedWinsByDecisionMajority) AS DOUBLE)) AS SMALLINT) AS red_wins_dec_majority,
         try_cast(round(try_cast(trim(RedWinsByDecisionSplit) AS DOUBLE)) AS SMALLINT) AS red_wins_dec_split,
         try_cast(round(try_cast(trim(RedWinsByDecisionUnanimous) AS DOUBLE)) AS SMALLINT) AS red_wins_dec_unanimous,
         try_cast(trim(RedAvgSigStrLanded) AS DOUBLE) AS red_avg_sig_str_landed,
         try_cast(trim(RedAvgSigStrPct) AS DOUBLE) AS red_avg_sig_str_pct,
         try_cast(trim(RedAvgSubAtt) AS DOUBLE) AS red_avg_sub_att,
         try_cast(trim(RedAvgTDLanded) AS DOUBLE) AS red_avg_td_landed,
         try_cast(trim(RedAvgTDPct) AS DOUBLE) AS red_avg_td_pct,
         try_cast(trim(RedHeightCms) AS DOUBLE) AS red_height_cms,
         try_cast(trim(RedReachCms) AS DOUBLE) AS red_reach_cms,
         try_cast(trim(RedAge) AS DOUBLE) AS red_age,
         RedStance AS red_stance,
         try_cast(round(try_cast(trim(BlueWins) AS DOUBLE)) AS SMALLINT) AS blue_wins,
         try_cast(round(try_cast(trim(BlueLosses) AS DOUBLE)) AS SMALLINT) AS blue_losses,
         try_cast(round(try_cast(trim(BlueCurrentWinStreak) AS DOUBLE)) AS SMALLINT) AS blue_current_win_streak,
         try_cast(round(try_cast(trim(BlueCurrentLoseStreak) AS DOUBLE)) AS SMALLINT) AS blue_current_lose_streak,
         try_cast(round(try_cast(trim(BlueWinsByKO) AS DOUBLE)) AS SMALLINT) AS blue_wins_ko,
         try_cast(round(try_cast(trim(BlueWinsBySubmission) AS DOUBLE)) AS SMALLINT) AS blue_wins_sub,
         try_cast(round(try_cast(trim(BlueWinsByDecisionMajority) AS DOUBLE)) AS SMALLINT) AS blue_wins_dec_majority,
         try_cast(round(try_cast(trim(BlueWinsByDecisionSplit) AS DOUBLE)) AS SMALLINT) AS blue_wins_dec_split,
         try_cast(round(try_cast(trim(BlueWinsByDecisionUnanimous) AS DOUBLE)) AS SMALLINT) AS blue_wins_dec_unanimous,
         try_cast(trim(BlueAvgSigStrLanded) AS DOUBLE) AS blue_avg_sig_str_landed,
         try_cast(trim(BlueAvgSigStrPct) AS DOUBLE) AS blue_avg_sig_str_pct,
         try_cast(trim(BlueAvgSubAtt) AS DOUBLE) AS blue_avg_sub_att,
         try_cast(trim(BlueAvgTDLanded) AS DOUBLE) AS blue_avg_td_landed,
         try_cast(trim(BlueAvgTDPct) AS DOUBLE) AS blue_avg_td_pct,
         try_cast(trim(BlueHeightCms) AS DOUBLE) AS blue_height_cms,
         try_cast(trim(BlueReachCms) AS DOUBLE) AS blue_reach_cms,
         try_cast(trim(BlueAge) AS DOUBLE) AS blue_age,
         BlueStance AS blue_stance
  FROM fight_history_raw
), passing AS (
  SELECT * FROM c
  WHERE event_date IS NOT NULL AND red_fighter IS NOT NULL AND blue_fighter IS NOT NULL
    AND winner IS NOT NULL AND weight_class IS NOT NULL AND number_of_rounds IS NOT NULL
)
SELECT * FROM passing
WHERE line_no IN (SELECT min(line_no) FROM passing GROUP BY fight_id)
