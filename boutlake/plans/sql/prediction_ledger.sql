-- The out-of-time ledger (run "stat"); the prediction time is left out.
WITH s AS ({ledger_scored})
SELECT 'stat:' || fight_id AS pred_id, 'stat' AS run_id, fight_id, p_red AS prob_red_wins, p_blue AS prob_blue_wins,
       p_red - red_imp_prob AS clv_red, CAST(CASE WHEN p_red >= 0.5 THEN 1 ELSE 0 END AS TINYINT) AS predicted_label,
       CAST(label AS TINYINT) AS actual_label, (CASE WHEN p_red >= 0.5 THEN 1 ELSE 0 END) = label AS correct
FROM s
