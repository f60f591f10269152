-- Title bout, five-round and empty-arena flags.
WITH fights AS ({history_fights})
SELECT fight_id, title_bout, coalesce(number_of_rounds = 5, false) AS is_5_round, empty_arena
FROM fights
