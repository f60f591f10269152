-- Settled fight count and date range, and the feature row count (one per fight).
WITH fights AS ({history_fights})
SELECT count(*) FILTER (WHERE label <> -1) AS total_fights,
       count(*) AS total_features,
       min(event_date) FILTER (WHERE label <> -1) AS date_min,
       max(event_date) FILTER (WHERE label <> -1) AS date_max
FROM fights
