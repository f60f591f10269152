-- The twenty newest settled fights (one row per key), newest first.
WITH passing AS ({history_passing}),
fights AS (
  SELECT * FROM passing
  WHERE line_no IN (SELECT min(line_no) FROM passing GROUP BY fight_id)
)
SELECT fight_id, event_date, red_fighter, blue_fighter, winner, weight_class, finish, finish_round,
       red_odds, blue_odds, red_imp_prob, blue_imp_prob, title_bout
FROM fights
ORDER BY event_date DESC, fight_id ASC
LIMIT 20
