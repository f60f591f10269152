-- Flat, Kelly and half-Kelly betting on the ledger at the recorded prices;
-- the computation time is left out.
WITH s AS ({ledger_scored}),
d AS (
  SELECT *, CASE WHEN red_odds > 0 THEN red_odds / 100.0 + 1 WHEN red_odds < 0 THEN 100.0 / abs(red_odds) + 1 END AS d_r,
            CASE WHEN blue_odds > 0 THEN blue_odds / 100.0 + 1 WHEN blue_odds < 0 THEN 100.0 / abs(blue_odds) + 1 END AS d_b
  FROM s
),
b AS (
  SELECT *, CASE WHEN coalesce(p_red * d_r > 1, false) AND (NOT coalesce(p_blue * d_b > 1, false) OR p_red * d_r >= p_blue * d_b) THEN 'red'
                 WHEN coalesce(p_blue * d_b > 1, false) THEN 'blue' END AS side
  FROM d
),
bet AS (
  SELECT event_date,
         CASE WHEN side = 'red' THEN p_red ELSE p_blue END AS p, CASE WHEN side = 'red' THEN d_r ELSE d_b END AS dd,
         CASE WHEN side = 'red' THEN label = 1 ELSE label = 0 END AS won,
         CASE WHEN side = 'red' THEN p_red - red_imp_prob ELSE p_blue - blue_imp_prob END AS clv
  FROM b WHERE side IS NOT NULL
),
staked AS (
  SELECT 'flat' AS strategy, event_date, won, dd, clv, 1.0 AS stake FROM bet
  UNION ALL SELECT 'kelly', event_date, won, dd, clv, (p * dd - 1) / (dd - 1) FROM bet
  UNION ALL SELECT 'half_kelly', event_date, won, dd, clv, (p * dd - 1) / (dd - 1) / 2 FROM bet
),
r AS (SELECT *, CASE WHEN won THEN stake * dd ELSE 0.0 END AS ret FROM staked),
daily AS (SELECT strategy, event_date, sum(ret - stake) AS profit FROM r GROUP BY strategy, event_date),
cum2 AS (
  SELECT strategy, event_date,
         sum(profit) OVER (PARTITION BY strategy ORDER BY event_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c
  FROM daily
),
peak AS (
  SELECT strategy, c,
         greatest(max(c) OVER (PARTITION BY strategy ORDER BY event_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS pk
  FROM cum2
),
dd AS (SELECT strategy, max(pk - c) AS max_drawdown FROM peak GROUP BY strategy),
tot AS (
  SELECT strategy, CAST(count(*) AS INTEGER) AS n_bets, CAST(count(*) FILTER (WHERE won) AS INTEGER) AS n_wins,
         sum(stake) AS total_staked, sum(ret) AS total_return, avg(clv) AS avg_clv
  FROM r GROUP BY strategy
)
SELECT 'stat:' || strategy AS bt_id, 'stat' AS run_id, strategy, n_bets, n_wins, CAST(n_wins AS DOUBLE) / n_bets AS win_rate,
       total_staked, total_return, (total_return - total_staked) / total_staked AS roi, avg_clv, max_drawdown
FROM tot JOIN dd USING (strategy)
