-- Win-rate, experience and streak differences; draws ignored, a debut counts as one fight.
WITH fights AS ({history_fights}),
t AS (
  SELECT *, greatest(coalesce(red_wins, 0) + coalesce(red_losses, 0), 1) AS rt,
            greatest(coalesce(blue_wins, 0) + coalesce(blue_losses, 0), 1) AS bt
  FROM fights
)
SELECT fight_id,
       CAST(coalesce(red_wins, 0) AS DOUBLE) / rt - CAST(coalesce(blue_wins, 0) AS DOUBLE) / bt AS win_rate_dif,
       CAST(rt - bt AS INTEGER) AS experience_dif,
       CAST(coalesce(red_current_win_streak, 0) - coalesce(blue_current_win_streak, 0) AS SMALLINT) AS win_streak_dif,
       CAST(coalesce(red_current_lose_streak, 0) - coalesce(blue_current_lose_streak, 0) AS SMALLINT) AS lose_streak_dif
FROM t
