-- App events with comparable language, version, city and model values.
SELECT event_id, event_time, user_id,
       replace(lower(trim(device_language)), '_', '-') AS language,
       regexp_replace(trim(app_version), '^[vV]', '') AS app_version,
       CASE WHEN trim(city_geoIp) IN ('', '(not set)') THEN NULL ELSE trim(city_geoIp) END AS city,
       trim(device_model) AS phone_model
FROM analytics
