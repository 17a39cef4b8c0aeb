-- Users reaching first_open, then add_transaction after it, then send_reminder after that.
WITH e AS (SELECT * FROM analytics WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
s1 AS (SELECT user_id, min(event_time) AS t1 FROM e WHERE event_name = 'first_open' GROUP BY user_id),
s2 AS (SELECT s1.user_id, min(e.event_time) AS t2 FROM s1 JOIN e ON e.user_id = s1.user_id
       WHERE e.event_name = 'add_transaction' AND e.event_time >= s1.t1 GROUP BY s1.user_id),
s3 AS (SELECT DISTINCT s2.user_id FROM s2 JOIN e ON e.user_id = s2.user_id
       WHERE e.event_name = 'send_reminder' AND e.event_time >= s2.t2)
SELECT 1 AS step, 'first_open' AS step_name, CAST((SELECT count(*) FROM s1) AS BIGINT) AS users
UNION ALL SELECT 2, 'add_transaction', (SELECT count(*) FROM s2)
UNION ALL SELECT 3, 'send_reminder', (SELECT count(*) FROM s3)
