-- Margin of every who-wins market with at least two outcomes.
WITH o AS ({odds_outcomes}),
pc AS (
  SELECT *, CASE WHEN oc.price > 0 THEN 100.0 / (oc.price + 100.0) ELSE abs(oc.price) / (abs(oc.price) + 100.0) END AS implied
  FROM o WHERE market = 'h2h' AND n_outcomes >= 2
)
SELECT snapshot_file, event_id, book_pos, market_pos, any_value(bookmaker) AS bookmaker,
       CAST(count(*) AS INTEGER) AS n_outcomes, CAST(count(oc.price) AS INTEGER) AS n_priced,
       CASE WHEN count(oc.price) > 0 THEN sum(implied) - 1 END AS vig,
       count(oc.price) >= 2 AS eligible
FROM pc GROUP BY snapshot_file, event_id, book_pos, market_pos
