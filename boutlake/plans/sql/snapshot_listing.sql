-- One row per snapshot file in time order: events, stored rows, arrival range, lateness.
WITH s AS (
  SELECT snapshot_file,
         strptime(regexp_extract(snapshot_file, 'odds_(\d{8}T\d{6})Z\.json', 1), '%Y%m%dT%H%M%S') AS snapshot_ts,
         count(DISTINCT id) AS n_events, count(*) AS n_rows,
         timezone('UTC', min(received_at)) AS first_received_at, timezone('UTC', max(received_at)) AS last_received_at
  FROM odds_snapshots GROUP BY snapshot_file
)
SELECT snapshot_file, snapshot_ts, CAST(snapshot_ts AS DATE) AS snapshot_date, n_events, n_rows,
       first_received_at, last_received_at,
       first_received_at > snapshot_ts + INTERVAL 1 HOUR AS late
FROM s ORDER BY snapshot_ts
