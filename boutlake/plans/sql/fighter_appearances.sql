-- Both corners of every fight as rows, with unprefixed statistics; used as a
-- common table by the fighter statements.
WITH fights AS ({history_fights})
SELECT fight_id, 'red' AS corner, red_fighter AS name, lower(red_fighter) AS name_key, blue_fighter AS opponent,
       event_date, label, finish, finish_round, red_wins AS wins, red_losses AS losses,
       red_current_win_streak AS current_win_streak, red_wins_ko AS wins_ko, red_wins_sub AS wins_sub,
       red_avg_sig_str_landed AS avg_sig_str_landed, red_avg_sig_str_pct AS avg_sig_str_pct,
       red_avg_td_landed AS avg_td_landed, red_avg_td_pct AS avg_td_pct, red_avg_sub_att AS avg_sub_att,
       red_height_cms AS height_cms, red_reach_cms AS reach_cms, red_age AS age, red_stance AS stance
FROM fights
UNION ALL
SELECT fight_id, 'blue', blue_fighter, lower(blue_fighter), red_fighter,
       event_date, label, finish, finish_round, blue_wins, blue_losses,
       blue_current_win_streak, blue_wins_ko, blue_wins_sub,
       blue_avg_sig_str_landed, blue_avg_sig_str_pct,
       blue_avg_td_landed, blue_avg_td_pct, blue_avg_sub_att,
       blue_height_cms, blue_reach_cms, blue_age, blue_stance
FROM fights
