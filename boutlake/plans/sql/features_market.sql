-- Margin-free probabilities recomputed from prices, their difference and log ratio.
WITH fights AS ({history_fights}),
i AS (
  SELECT fight_id,
         CASE WHEN red_odds > 0 THEN 100.0 / (red_odds + 100.0) ELSE abs(red_odds) / (abs(red_odds) + 100.0) END AS ri,
         CASE WHEN blue_odds > 0 THEN 100.0 / (blue_odds + 100.0) ELSE abs(blue_odds) / (abs(blue_odds) + 100.0) END AS bi
  FROM fights
), nv AS (
  SELECT fight_id,
         CASE WHEN ri + bi > 0 THEN ri / (ri + bi) END AS r,
         CASE WHEN ri + bi > 0 THEN bi / (ri + bi) END AS b
  FROM i
)
SELECT fight_id, r AS red_imp_prob_novigml, b AS blue_imp_prob_novigml, r - b AS odds_edge,
       CASE WHEN r > 0 AND b > 0 THEN ln(r / b) END AS log_odds_ratio
FROM nv
