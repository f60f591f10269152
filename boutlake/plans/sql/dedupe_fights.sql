-- The first storable row of each fight key and how many repeats it had.
WITH passing AS ({history_passing})
SELECT fight_id, min(line_no) AS line_no, count(*) - 1 AS n_dropped
FROM passing GROUP BY fight_id
