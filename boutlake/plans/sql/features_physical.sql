-- Height, reach and age differences, red minus blue.
WITH fights AS ({history_fights})
SELECT fight_id, red_height_cms - blue_height_cms AS height_dif_cm, red_reach_cms - blue_reach_cms AS reach_dif_cm,
       red_age - blue_age AS age_dif_yrs
FROM fights
