-- Up to twenty distinct stored names from either corner containing "mor",
-- ignoring case, in code-point order.
WITH fights AS ({history_fights}),
names AS (SELECT red_fighter AS name FROM fights UNION SELECT blue_fighter FROM fights)
SELECT name FROM names WHERE lower(name) LIKE '%mor%' ORDER BY name LIMIT 20
