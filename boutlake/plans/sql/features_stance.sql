-- Fixed stance codes by exact match and the orthodox-against-southpaw flag.
WITH fights AS ({history_fights}),
s AS (
  SELECT fight_id,
         CAST(CASE red_stance WHEN 'Orthodox' THEN 0 WHEN 'Southpaw' THEN 1 WHEN 'Switch' THEN 2 WHEN 'Open Stance' THEN 3 ELSE -1 END AS SMALLINT) AS r,
         CAST(CASE blue_stance WHEN 'Orthodox' THEN 0 WHEN 'Southpaw' THEN 1 WHEN 'Switch' THEN 2 WHEN 'Open Stance' THEN 3 ELSE -1 END AS SMALLINT) AS b
  FROM fights
)
SELECT fight_id, r AS red_stance_enc, b AS blue_stance_enc, (r = 0 AND b = 1) OR (r = 1 AND b = 0) AS ortho_vs_southpaw
FROM s
