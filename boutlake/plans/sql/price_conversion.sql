-- Implied probability and decimal odds of every quoted outcome.
WITH o AS ({odds_outcomes})
SELECT snapshot_file, event_id, book_pos, market_pos, outcome_pos, bookmaker, market, oc.name AS name, oc.price AS price,
       CASE WHEN oc.price > 0 THEN 100.0 / (oc.price + 100.0) ELSE abs(oc.price) / (abs(oc.price) + 100.0) END AS implied,
       CASE WHEN oc.price > 0 THEN oc.price / 100.0 + 1.0 WHEN oc.price < 0 THEN 100.0 / abs(oc.price) + 1.0 END AS decimal
FROM o
