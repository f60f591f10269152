-- Career summary per lower-cased name from one corner's rows: red when the
-- name ever fought in red, else blue.
WITH app AS ({fighter_appearances}),
pick AS (
  SELECT name_key, CASE WHEN bool_or(corner = 'red') THEN 'red' ELSE 'blue' END AS corner
  FROM app GROUP BY name_key
),
g AS (
  SELECT a.name_key, a.corner, min(a.name) AS name, count(*) AS total_fights,
         count(*) FILTER (WHERE (a.corner = 'red' AND a.label = 1) OR (a.corner = 'blue' AND a.label = 0)) AS wins,
         count(*) FILTER (WHERE (a.corner = 'red' AND a.label = 0) OR (a.corner = 'blue' AND a.label = 1)) AS losses,
         avg(avg_sig_str_landed) AS avg_slpm, avg(avg_sig_str_pct) AS avg_str_acc, avg(avg_td_landed) AS avg_td,
         avg(avg_td_pct) AS avg_td_acc, avg(avg_sub_att) AS avg_sub, max(stance) AS stance,
         avg(height_cms) AS height_cms, avg(reach_cms) AS reach_cms, avg(age) AS age,
         max(wins_ko) AS wins_ko, max(wins_sub) AS wins_sub
  FROM app a JOIN pick p ON a.name_key = p.name_key AND a.corner = p.corner
  GROUP BY a.name_key, a.corner
)
SELECT name_key, name, corner, total_fights, wins, losses, avg_slpm, avg_str_acc, avg_td, avg_td_acc, avg_sub,
       stance, height_cms, reach_cms, age, wins_ko, wins_sub,
       CASE WHEN wins + losses > 0 THEN round_even(CAST(wins AS DOUBLE) / (wins + losses) * 1000, 0) / 1000 END AS win_rate
FROM g
