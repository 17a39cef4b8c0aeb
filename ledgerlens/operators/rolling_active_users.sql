-- Distinct users and events over each day and the six days before it.
WITH e AS (SELECT user_id, CAST(event_time AS DATE) AS d FROM analytics WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day FROM e)
SELECT day, CAST(count(DISTINCT e.user_id) AS BIGINT) AS active_users, CAST(count(e.user_id) AS BIGINT) AS events
FROM days LEFT JOIN e ON e.d BETWEEN days.day - 6 AND days.day GROUP BY day
