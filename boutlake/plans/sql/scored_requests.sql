-- Every request with both fighters' ratings (looked up by lower-cased name),
-- its status and unrounded score; used as a common table below.
WITH ratings AS ({fighter_ratings}),
req AS (
  SELECT request_id, fighter_a, fighter_b, lower(fighter_a) AS ka, lower(fighter_b) AS kb FROM matchup_requests
),
j AS (
  SELECT r.request_id, r.fighter_a, r.fighter_b, r.ka, r.kb,
         a.name_key IS NOT NULL AS has_a, b.name_key IS NOT NULL AS has_b,
         a.win_rate AS a_win_rate, b.win_rate AS b_win_rate, a.slpm AS a_slpm, b.slpm AS b_slpm,
         a.str_acc AS a_str_acc, b.str_acc AS b_str_acc, a.td_avg AS a_td_avg, b.td_avg AS b_td_avg,
         a.td_acc AS a_td_acc, b.td_acc AS b_td_acc, a.sub_avg AS a_sub_avg, b.sub_avg AS b_sub_avg,
         a.reach AS a_reach, b.reach AS b_reach,
         CAST(a.win_streak AS DOUBLE) AS a_win_streak, CAST(b.win_streak AS DOUBLE) AS b_win_streak
  FROM req r LEFT JOIN ratings a ON a.name_key = r.ka LEFT JOIN ratings b ON b.name_key = r.kb
)
SELECT *,
       CASE WHEN coalesce(ka = kb, false) THEN 'same_fighter'
            WHEN ka IS NULL OR ka = '' OR kb IS NULL OR kb = '' OR NOT has_a OR NOT has_b THEN 'unknown_fighter'
            ELSE 'ok' END AS status,
       0.0 + 3.0 * (a_win_rate - b_win_rate) + 1.5 * (a_slpm - b_slpm) + 1.0 * (a_str_acc - b_str_acc)
           + 0.8 * (a_td_avg - b_td_avg) + 0.6 * (a_td_acc - b_td_acc) + 0.5 * (a_sub_avg - b_sub_avg)
           + 0.3 * (a_reach - b_reach) + 0.7 * (a_win_streak - b_win_streak) AS raw_score
FROM j
