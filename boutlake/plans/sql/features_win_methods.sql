-- Shares of wins by knockout, submission and decision per corner; NULL without wins.
WITH fights AS ({history_fights})
SELECT fight_id,
       CASE WHEN red_wins > 0 THEN CAST(coalesce(red_wins_ko, 0) AS DOUBLE) / red_wins END AS red_ko_rate,
       CASE WHEN red_wins > 0 THEN CAST(coalesce(red_wins_sub, 0) AS DOUBLE) / red_wins END AS red_sub_rate,
       CASE WHEN red_wins > 0 THEN CAST(coalesce(red_wins_dec_majority, 0) + coalesce(red_wins_dec_split, 0)
                                        + coalesce(red_wins_dec_unanimous, 0) AS DOUBLE) / red_wins END AS red_dec_rate,
       CASE WHEN blue_wins > 0 THEN CAST(coalesce(blue_wins_ko, 0) AS DOUBLE) / blue_wins END AS blue_ko_rate,
       CASE WHEN blue_wins > 0 THEN CAST(coalesce(blue_wins_sub, 0) AS DOUBLE) / blue_wins END AS blue_sub_rate,
       CASE WHEN blue_wins > 0 THEN CAST(coalesce(blue_wins_dec_majority, 0) + coalesce(blue_wins_dec_split, 0)
                                         + coalesce(blue_wins_dec_unanimous, 0) AS DOUBLE) / blue_wins END AS blue_dec_rate
FROM fights
