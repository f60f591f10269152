-- Settled two-sided fights on or after 2023-01-01 scored red against blue
-- with ratings taken from fights before that date; used by the ledger
-- statements.
WITH fights AS ({history_fights}),
before AS (SELECT * FROM fights WHERE event_date < DATE '2023-01-01'),
app AS (
  SELECT 'red' AS corner, lower(red_fighter) AS name_key, label, red_current_win_streak AS current_win_streak,
         red_wins_ko AS wins_ko, red_avg_sig_str_landed AS avg_sig_str_landed, red_avg_sig_str_pct AS avg_sig_str_pct,
         red_avg_td_landed AS avg_td_landed, red_avg_td_pct AS avg_td_pct, red_avg_sub_att AS avg_sub_att,
         red_height_cms AS height_cms, red_reach_cms AS reach_cms, red_age AS age
  FROM before
  UNION ALL
  SELECT 'blue', lower(blue_fighter), label, blue_current_win_streak, blue_wins_ko, blue_avg_sig_str_landed,
         blue_avg_sig_str_pct, blue_avg_td_landed, blue_avg_td_pct, blue_avg_sub_att, blue_height_cms,
         blue_reach_cms, blue_age
  FROM before
),
per AS (
  SELECT name_key, corner,
         count(*) FILTER (WHERE (corner = 'red' AND label = 1) OR (corner = 'blue' AND label = 0)) AS wins,
         count(*) FILTER (WHERE (corner = 'red' AND label = 0) OR (corner = 'blue' AND label = 1)) AS losses,
         avg(coalesce(avg_sig_str_landed, 0)) AS slpm, avg(coalesce(avg_sig_str_pct, 0.45)) AS str_acc,
         avg(coalesce(avg_td_landed, 0)) AS td_avg, avg(coalesce(avg_td_pct, 0.4)) AS td_acc,
         avg(coalesce(avg_sub_att, 0)) AS sub_avg, avg(coalesce(reach_cms, 180)) AS reach,
         CAST(max(coalesce(current_win_streak, 0)) AS DOUBLE) AS win_streak
  FROM app GROUP BY name_key, corner
),
choice AS (
  SELECT k.name_key,
         CASE WHEN coalesce(r.wins + r.losses, 0) > 0 OR b.name_key IS NULL THEN 'red' ELSE 'blue' END AS corner
  FROM (SELECT DISTINCT name_key FROM app) k
  LEFT JOIN per r ON r.name_key = k.name_key AND r.corner = 'red'
  LEFT JOIN per b ON b.name_key = k.name_key AND b.corner = 'blue'
),
ratings AS (
  SELECT p.*, CASE WHEN wins + losses > 0 THEN CAST(wins AS DOUBLE) / (wins + losses) ELSE 0.5 END AS win_rate
  FROM per p JOIN choice c ON p.name_key = c.name_key AND p.corner = c.corner
),
later AS (
  SELECT * FROM fights WHERE event_date >= DATE '2023-01-01' AND lower(trim(winner)) IN ('red', 'blue')
),
j AS (
  SELECT l.fight_id, l.event_date, l.label, l.red_odds, l.blue_odds, l.red_fighter, l.blue_fighter,
         lower(l.red_fighter) AS ka, lower(l.blue_fighter) AS kb,
         a.name_key IS NOT NULL AND b.name_key IS NOT NULL AS rated,
         0.0 + 3.0 * (a.win_rate - b.win_rate) + 1.5 * (a.slpm - b.slpm) + 1.0 * (a.str_acc - b.str_acc)
             + 0.8 * (a.td_avg - b.td_avg) + 0.6 * (a.td_acc - b.td_acc) + 0.5 * (a.sub_avg - b.sub_avg)
             + 0.3 * (a.reach - b.reach) + 0.7 * (a.win_streak - b.win_streak) AS raw_score
  FROM later l LEFT JOIN ratings a ON a.name_key = lower(l.red_fighter) LEFT JOIN ratings b ON b.name_key = lower(l.blue_fighter)
),
market AS (
  SELECT fight_id,
         CASE WHEN red_odds > 0 THEN 100.0 / (red_odds + 100.0) ELSE abs(red_odds) / (abs(red_odds) + 100.0) END AS ri,
         CASE WHEN blue_odds > 0 THEN 100.0 / (blue_odds + 100.0) ELSE abs(blue_odds) / (abs(blue_odds) + 100.0) END AS bi
  FROM later
)
SELECT j.fight_id, j.event_date, j.label, j.red_odds, j.blue_odds,
       round_even(1.0 / (1.0 + exp(-2.0 * raw_score)) * 10000, 0) / 10000 AS p_red,
       round_even((1.0 - 1.0 / (1.0 + exp(-2.0 * raw_score))) * 10000, 0) / 10000 AS p_blue,
       CASE WHEN ri + bi > 0 THEN ri / (ri + bi) END AS red_imp_prob,
       CASE WHEN ri + bi > 0 THEN bi / (ri + bi) END AS blue_imp_prob
FROM j JOIN market USING (fight_id)
WHERE rated AND ka <> kb AND ka <> '' AND kb <> ''
