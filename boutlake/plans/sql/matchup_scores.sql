-- Fixed-weight logistic win probability of every request; numbers only for ok pairs.
WITH s AS ({scored_requests})
SELECT request_id, fighter_a, fighter_b, status,
       CASE WHEN status = 'ok' THEN round_even(raw_score * 10000, 0) / 10000 END AS score,
       CASE WHEN status = 'ok' THEN round_even(1.0 / (1.0 + exp(-2.0 * raw_score)) * 10000, 0) / 10000 END AS prob_a,
       CASE WHEN status = 'ok' THEN round_even((1.0 - 1.0 / (1.0 + exp(-2.0 * raw_score))) * 10000, 0) / 10000 END AS prob_b
FROM s
