-- Rating inputs per lower-cased name from one corner's rows (red when its
-- rows hold a result or there are no blue rows), means taken after filling.
WITH app AS ({fighter_appearances}),
per AS (
  SELECT name_key, corner, count(*) AS n,
         count(*) FILTER (WHERE (corner = 'red' AND label = 1) OR (corner = 'blue' AND label = 0)) AS wins,
         count(*) FILTER (WHERE (corner = 'red' AND label = 0) OR (corner = 'blue' AND label = 1)) AS losses,
         avg(coalesce(avg_sig_str_landed, 0)) AS slpm, avg(coalesce(avg_sig_str_pct, 0.45)) AS str_acc,
         avg(coalesce(avg_td_landed, 0)) AS td_avg, avg(coalesce(avg_td_pct, 0.4)) AS td_acc,
         avg(coalesce(avg_sub_att, 0)) AS sub_avg, avg(coalesce(height_cms, 178)) AS height,
         avg(coalesce(reach_cms, 180)) AS reach, avg(coalesce(age, 29)) AS age,
         CAST(max(coalesce(current_win_streak, 0)) AS INTEGER) AS win_streak,
         CAST(max(coalesce(wins_ko, 0)) AS INTEGER) AS wins_ko
  FROM app GROUP BY name_key, corner
),
choice AS (
  SELECT k.name_key,
         CASE WHEN coalesce(r.wins + r.losses, 0) > 0 OR b.name_key IS NULL THEN 'red' ELSE 'blue' END AS corner
  FROM (SELECT DISTINCT name_key FROM app) k
  LEFT JOIN per r ON r.name_key = k.name_key AND r.corner = 'red'
  LEFT JOIN per b ON b.name_key = k.name_key AND b.corner = 'blue'
)
SELECT p.name_key, p.corner, slpm, str_acc, td_avg, td_acc, sub_avg, height, reach, age, wins, losses,
       win_streak, wins_ko,
       CASE WHEN wins + losses > 0 THEN CAST(wins AS DOUBLE) / (wins + losses) ELSE 0.5 END AS win_rate
FROM per p JOIN choice c ON p.name_key = c.name_key AND p.corner = c.corner
