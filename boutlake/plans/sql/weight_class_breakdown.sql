-- The ten weight classes with the most settled fights (one row per key).
WITH passing AS ({history_passing}),
fights AS (
  SELECT * FROM passing
  WHERE line_no IN (SELECT min(line_no) FROM passing GROUP BY fight_id)
)
SELECT weight_class, count(*) AS n
FROM fights GROUP BY weight_class
ORDER BY n DESC, weight_class ASC
LIMIT 10
