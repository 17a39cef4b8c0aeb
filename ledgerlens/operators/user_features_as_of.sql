-- Feature table over what was known before 2022-04-18 00:00 UTC.
WITH params AS (SELECT DATE '2022-04-18' AS as_of),
tx_src AS (SELECT * FROM transactions WHERE exported_at < TIMESTAMPTZ '2022-04-18 00:00:00+00'),
users_src AS (SELECT * FROM users WHERE exported_at < TIMESTAMPTZ '2022-04-18 00:00:00+00'),
events_src AS (SELECT * FROM analytics WHERE event_time < TIMESTAMPTZ '2022-04-18 00:00:00+00'),
{{_feature_chain}}
SELECT * FROM features
