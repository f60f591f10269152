-- Each fighter's last ten settled fights from both corners, newest first; a
-- fight where both corners share the name counts once, as red.
WITH app AS ({fighter_appearances}),
once AS (
  SELECT * FROM app
  WHERE label <> -1 AND NOT (corner = 'blue' AND lower(opponent) = name_key)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY name_key ORDER BY event_date DESC NULLS LAST, fight_id ASC) AS rank
  FROM once
)
SELECT name_key, CAST(rank AS INTEGER) AS rank, fight_id, event_date, opponent,
       CASE WHEN (corner = 'red' AND label = 1) OR (corner = 'blue' AND label = 0) THEN 'W' ELSE 'L' END AS result,
       finish, finish_round
FROM ranked WHERE rank <= 10
