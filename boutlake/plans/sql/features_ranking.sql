-- Ranked flags (rank 0 counts) and the rank difference when both are ranked.
WITH fights AS ({history_fights})
SELECT fight_id, r_match_wc_rank IS NOT NULL AS red_ranked, b_match_wc_rank IS NOT NULL AS blue_ranked,
       CAST(CASE WHEN r_match_wc_rank IS NOT NULL AND b_match_wc_rank IS NOT NULL
                 THEN r_match_wc_rank - b_match_wc_rank END AS SMALLINT) AS rank_dif
FROM fights
