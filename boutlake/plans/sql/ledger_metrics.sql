-- Accuracy, log loss, Brier score and mean CLV of the ledger, beside the market.
WITH s AS ({ledger_scored})
SELECT 'stat' AS run_id, count(*) AS n,
       avg(CASE WHEN (CASE WHEN p_red >= 0.5 THEN 1 ELSE 0 END) = label THEN 1.0 ELSE 0.0 END) AS accuracy,
       avg(-ln(least(greatest(CASE WHEN label = 1 THEN p_red ELSE p_blue END, 1e-15), 1 - 1e-15))) AS log_loss,
       avg((p_red - label) * (p_red - label)) AS brier,
       avg(p_red - red_imp_prob) AS mean_clv,
       count(red_imp_prob) AS market_n,
       avg(CASE WHEN red_imp_prob IS NOT NULL THEN CASE WHEN (CASE WHEN red_imp_prob >= 0.5 THEN 1 ELSE 0 END) = label THEN 1.0 ELSE 0.0 END END) AS market_accuracy,
       avg(CASE WHEN red_imp_prob IS NOT NULL THEN -ln(least(greatest(CASE WHEN label = 1 THEN red_imp_prob ELSE 1 - red_imp_prob END, 1e-15), 1 - 1e-15)) END) AS market_log_loss
FROM s
