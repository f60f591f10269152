-- Predicted winner and confidence band of every request.
WITH m AS ({matchup_scores})
SELECT request_id, status,
       CASE WHEN status = 'ok' THEN CASE WHEN prob_a >= 0.5 THEN fighter_a ELSE fighter_b END END AS predicted_winner,
       prob_a, prob_b,
       CASE WHEN status = 'ok' THEN CASE WHEN greatest(prob_a, prob_b) >= 0.70 THEN 'high'
                                         WHEN greatest(prob_a, prob_b) >= 0.60 THEN 'moderate' ELSE 'low' END END AS confidence
FROM m
