-- Stable key of every raw bout row: first 12 hex digits of MD5 over the date
-- text as stored and both names stripped and lower-cased.
SELECT line_no,
       substr(md5(Date || '|' || lower(regexp_replace(RedFighter, '^\s+|\s+$', '', 'g'))
                       || '|' || lower(regexp_replace(BlueFighter, '^\s+|\s+$', '', 'g'))), 1, 12) AS fight_id
FROM fight_history_raw
