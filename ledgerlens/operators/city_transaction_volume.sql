-- Ledger volume by city of each user's first app event.
WITH {{_ledger_rows}}, f AS (
    SELECT user_id, city_geoIp AS city FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_id) AS rn FROM analytics
        WHERE user_id IS NOT NULL) WHERE rn = 1)
SELECT f.city, CAST(count(DISTINCT l.user_id) AS BIGINT) AS users, CAST(count(*) AS BIGINT) AS rows,
       CAST(sum(l.amount) AS DOUBLE) AS amount
FROM ledger l LEFT JOIN f USING (user_id) WHERE l.user_id IS NOT NULL GROUP BY f.city
