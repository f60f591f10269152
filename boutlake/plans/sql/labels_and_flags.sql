-- Binary label, title and empty-arena flags, parsed date and cleaned winner.
SELECT line_no,
       CAST(CASE WHEN lower(trim(Winner)) = 'red' THEN 1 ELSE 0 END AS TINYINT) AS label,
       coalesce(lower(trim(TitleBout)) IN ('true', '1'), false) AS title_bout,
       coalesce(lower(trim(EmptyArena)) IN ('true', '1'), false) AS empty_arena,
       CAST(CASE WHEN regexp_full_match(trim(Date), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(Date), '%Y-%m-%d')
                 WHEN regexp_full_match(trim(Date), '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(trim(Date), '%m/%d/%Y')
            END AS DATE) AS event_date,
       nullif(trim(Winner), '') AS winner
FROM fight_history_raw
