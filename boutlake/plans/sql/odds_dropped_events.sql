-- Events that yield no normalised row, with the first reason that applies.
WITH ev AS (SELECT DISTINCT ON (snapshot_file, id) snapshot_file, id AS event_id, bookmakers FROM odds_snapshots),
margins AS ({bookmaker_margins}),
per AS (
  SELECT snapshot_file, event_id, count(*) AS n_markets, count(*) FILTER (WHERE eligible) AS n_eligible
  FROM margins GROUP BY snapshot_file, event_id
)
SELECT e.snapshot_file, e.event_id,
       CASE WHEN coalesce(len(e.bookmakers), 0) = 0 THEN 'no_bookmakers'
            WHEN coalesce(p.n_markets, 0) = 0 THEN 'no_h2h_market'
            ELSE 'too_few_prices' END AS reason
FROM ev e LEFT JOIN per p USING (snapshot_file, event_id)
WHERE coalesce(p.n_eligible, 0) = 0
