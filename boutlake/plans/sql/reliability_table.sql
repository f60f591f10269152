-- Ledger red-win probabilities in ten equal-width bins.
WITH s AS ({ledger_scored})
SELECT CAST(least(floor(p_red * 10), 9) AS INTEGER) AS bin, count(*) AS n, avg(p_red) AS mean_pred,
       avg(CAST(label AS DOUBLE)) AS observed_rate
FROM s GROUP BY 1 ORDER BY 1
