-- Users per normalised language of their first recorded attributes.
WITH f AS (SELECT replace(lower(trim(device_language)), '_', '-') AS language FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_id) AS rn FROM analytics WHERE user_id IS NOT NULL)
    WHERE rn = 1)
SELECT language, CAST(count(*) AS BIGINT) AS users, count(*) / sum(count(*)) OVER () AS share FROM f GROUP BY language
