-- Every quoted outcome of each distinct archived event, with 0-based
-- positions; used as a common table by the odds statements.
WITH ev AS (SELECT DISTINCT ON (snapshot_file, id) * FROM odds_snapshots),
b AS (
  SELECT snapshot_file, id AS event_id, generate_subscripts(bookmakers, 1) - 1 AS book_pos, unnest(bookmakers) AS bk
  FROM ev
),
m AS (
  SELECT snapshot_file, event_id, book_pos, bk.key AS bookmaker,
         generate_subscripts(bk.markets, 1) - 1 AS market_pos, unnest(bk.markets) AS mk
  FROM b
)
SELECT snapshot_file, event_id, CAST(book_pos AS INTEGER) AS book_pos, CAST(market_pos AS INTEGER) AS market_pos,
       CAST(generate_subscripts(mk.outcomes, 1) - 1 AS INTEGER) AS outcome_pos,
       bookmaker, mk.key AS market, len(mk.outcomes) AS n_outcomes, unnest(mk.outcomes) AS oc
FROM m
