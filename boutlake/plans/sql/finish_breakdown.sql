-- Settled fights by year, weight class, gender and finish, with all subtotals.
WITH fights AS ({history_fights}),
sums AS (
    SELECT year(event_date)::INT AS year, weight_class, gender, upper(finish) AS finish,
           grouping(year(event_date)::INT) = 1 AS all_years, grouping(weight_class) = 1 AS all_classes,
           grouping(gender) = 1 AS all_genders, grouping(upper(finish)) = 1 AS all_finishes, count(*) AS n_fights
    FROM fights
    WHERE label <> -1
    GROUP BY CUBE (year(event_date)::INT, weight_class, gender, upper(finish))
)
SELECT *, n_fights / max(CASE WHEN all_finishes THEN n_fights END) OVER (
           PARTITION BY year, weight_class, gender, all_years, all_classes, all_genders) AS share
FROM sums
WHERE n_fights > 0
