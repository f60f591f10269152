-- Eight rows per ok request: both ratings, difference and weighted difference, 3 places.
WITH s AS ({scored_requests}),
ok AS (SELECT * FROM s WHERE status = 'ok'),
parts AS (
  SELECT request_id, 'win_rate' AS input, a_win_rate AS a, b_win_rate AS b, 3.0 AS w FROM ok
  UNION ALL SELECT request_id, 'slpm', a_slpm, b_slpm, 1.5 FROM ok
  UNION ALL SELECT request_id, 'str_acc', a_str_acc, b_str_acc, 1.0 FROM ok
  UNION ALL SELECT request_id, 'td_avg', a_td_avg, b_td_avg, 0.8 FROM ok
  UNION ALL SELECT request_id, 'td_acc', a_td_acc, b_td_acc, 0.6 FROM ok
  UNION ALL SELECT request_id, 'sub_avg', a_sub_avg, b_sub_avg, 0.5 FROM ok
  UNION ALL SELECT request_id, 'reach', a_reach, b_reach, 0.3 FROM ok
  UNION ALL SELECT request_id, 'win_streak', a_win_streak, b_win_streak, 0.7 FROM ok
)
SELECT request_id, input, round_even(a * 1000, 0) / 1000 AS a, round_even(b * 1000, 0) / 1000 AS b,
       round_even((a - b) * 1000, 0) / 1000 AS diff, round_even(w * (a - b) * 1000, 0) / 1000 AS weighted
FROM parts
