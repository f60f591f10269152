-- The eligible who-wins market with the smallest margin per event; ties to
-- the smallest positions.
WITH margins AS ({bookmaker_margins}),
r AS (
  SELECT *, row_number() OVER (PARTITION BY snapshot_file, event_id ORDER BY vig, book_pos, market_pos) AS k
  FROM margins WHERE eligible
)
SELECT snapshot_file, event_id, book_pos, market_pos, bookmaker, vig FROM r WHERE k = 1
