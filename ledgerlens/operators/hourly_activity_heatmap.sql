-- Events and users by UTC weekday (Monday 1) and hour.
SELECT CAST(isodow(event_time) AS INTEGER) AS weekday, CAST(hour(event_time) AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM analytics WHERE event_time IS NOT NULL GROUP BY ALL
