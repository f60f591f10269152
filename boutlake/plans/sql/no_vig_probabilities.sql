-- Implied and margin-free probabilities of each raw row's two prices.
WITH p AS (
  SELECT line_no,
         try_cast(regexp_replace(trim(RedOdds), '^\+', '') AS DOUBLE) AS r,
         try_cast(regexp_replace(trim(BlueOdds), '^\+', '') AS DOUBLE) AS b
  FROM fight_history_raw
), i AS (
  SELECT line_no,
         CASE WHEN r > 0 THEN 100.0 / (r + 100.0) ELSE abs(r) / (abs(r) + 100.0) END AS red_implied,
         CASE WHEN b > 0 THEN 100.0 / (b + 100.0) ELSE abs(b) / (abs(b) + 100.0) END AS blue_implied
  FROM p
)
SELECT line_no, red_implied, blue_implied,
       CASE WHEN red_implied + blue_implied > 0 THEN red_implied / (red_implied + blue_implied) END AS red_no_vig,
       CASE WHEN red_implied + blue_implied > 0 THEN blue_implied / (red_implied + blue_implied) END AS blue_no_vig
FROM i
