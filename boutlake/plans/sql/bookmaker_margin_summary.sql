-- Per bookmaker: events priced with two or more prices on the who-wins
-- market, mean and lowest margin there, and events where it was sharpest.
WITH margins AS ({bookmaker_margins}),
best AS ({sharpest_bookmaker}),
per_book AS (
  SELECT bookmaker, count(DISTINCT (snapshot_file, event_id)) AS n_events, avg(vig) AS mean_vig, min(vig) AS min_vig
  FROM margins WHERE eligible GROUP BY bookmaker
),
wins AS (SELECT bookmaker, count(*) AS n_sharpest FROM best GROUP BY bookmaker)
SELECT p.bookmaker, n_events, mean_vig, min_vig, coalesce(n_sharpest, 0) AS n_sharpest,
       CAST(coalesce(n_sharpest, 0) AS DOUBLE) / n_events AS sharpest_share
FROM per_book p LEFT JOIN wins w USING (bookmaker)
