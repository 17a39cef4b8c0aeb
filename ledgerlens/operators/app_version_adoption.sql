-- First and last sight, events and users per cleaned app version.
SELECT regexp_replace(trim(app_version), '^[vV]', '') AS app_version, min(event_time) AS first_seen,
       max(event_time) AS last_seen, CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM analytics GROUP BY 1
