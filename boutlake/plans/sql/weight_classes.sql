-- Distinct stored weight classes of the fights table (one row per key), in
-- code-point order.
WITH passing AS ({history_passing}),
fights AS (
  SELECT * FROM passing
  WHERE line_no IN (SELECT min(line_no) FROM passing GROUP BY fight_id)
)
SELECT DISTINCT weight_class FROM fights ORDER BY weight_class
