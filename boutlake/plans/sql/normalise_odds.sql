-- One row per event with a usable market: favourite and underdog of the
-- sharpest market, probabilities and margin rounded to 4 places (ties to even).
WITH o AS ({odds_outcomes}),
best AS ({sharpest_bookmaker}),
priced AS (
  SELECT o.snapshot_file, o.event_id, oc.name AS name, oc.price AS price, b.bookmaker, b.vig,
         CASE WHEN oc.price > 0 THEN 100.0 / (oc.price + 100.0) ELSE abs(oc.price) / (abs(oc.price) + 100.0) END AS implied,
         row_number() OVER (PARTITION BY o.snapshot_file, o.event_id
                            ORDER BY CASE WHEN oc.price > 0 THEN 100.0 / (oc.price + 100.0) ELSE abs(oc.price) / (abs(oc.price) + 100.0) END DESC,
                                     o.outcome_pos) AS k
  FROM o JOIN best b USING (snapshot_file, event_id, book_pos, market_pos)
  WHERE oc.price IS NOT NULL
),
pair AS (
  SELECT a.snapshot_file, a.event_id, a.name AS fighter_a, b.name AS fighter_b, a.price AS odds_a, b.price AS odds_b,
         a.implied AS ia, b.implied AS ib, a.bookmaker, a.vig
  FROM priced a JOIN priced b ON a.snapshot_file = b.snapshot_file AND a.event_id = b.event_id AND a.k = 1 AND b.k = 2
),
ev AS (SELECT DISTINCT ON (snapshot_file, id) snapshot_file, id AS event_id, commence_time FROM odds_snapshots)
SELECT p.snapshot_file, p.event_id, fighter_a, fighter_b, odds_a, odds_b,
       round_even(ia * 10000, 0) / 10000 AS imp_prob_a, round_even(ib * 10000, 0) / 10000 AS imp_prob_b,
       round_even(ia / (ia + ib) * 10000, 0) / 10000 AS no_vig_a, round_even(ib / (ia + ib) * 10000, 0) / 10000 AS no_vig_b,
       bookmaker, round_even(vig * 10000, 0) / 10000 AS vig,
       try_strptime(e.commence_time, '%Y-%m-%dT%H:%M:%SZ') AS commence_time,
       strptime(regexp_extract(p.snapshot_file, 'odds_(\d{8}T\d{6})Z\.json', 1), '%Y%m%dT%H%M%S') AS fetched_at
FROM pair p JOIN ev e USING (snapshot_file, event_id)
