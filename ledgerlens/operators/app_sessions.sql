-- Sessions of each user's events split by more than 30 minutes of inactivity.
WITH e AS (SELECT user_id, event_time FROM analytics WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                       OR event_time - lag(event_time) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS start
      FROM e WINDOW w AS (PARTITION BY user_id ORDER BY event_time)),
n AS (SELECT *, sum(start) OVER (PARTITION BY user_id ORDER BY event_time, start DESC
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no FROM g)
SELECT user_id, CAST(session_no AS INTEGER) AS session_no, min(event_time) AS session_start,
       max(event_time) AS session_end, CAST(count(*) AS BIGINT) AS events
FROM n GROUP BY user_id, session_no
