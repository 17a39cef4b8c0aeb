-- Share of each signup month's users active k months later.
WITH {{_ledger_rows}}, {{_user_rows}},
c AS (SELECT id AS user_id, date_trunc('month', CAST(make_timestamp(min(user_signup_date) * 1000000) AS DATE)) AS cm
      FROM typed_users WHERE id IS NOT NULL GROUP BY id HAVING min(user_signup_date) IS NOT NULL),
sizes AS (SELECT cm, count(*) AS cohort_size FROM c GROUP BY cm),
a AS (SELECT DISTINCT user_id, date_trunc('month', CAST(make_timestamp(creation_s * 1000000) AS DATE)) AS am
      FROM ledger WHERE user_id IS NOT NULL AND creation_s IS NOT NULL),
j AS (SELECT c.cm, CAST(date_diff('month', c.cm, a.am) AS INTEGER) AS month_offset, count(*) AS active_users
      FROM a JOIN c USING (user_id) WHERE a.am >= c.cm GROUP BY ALL)
SELECT strftime(j.cm, '%Y-%m') AS cohort, month_offset, CAST(cohort_size AS BIGINT) AS cohort_size,
       CAST(active_users AS BIGINT) AS active_users, active_users / cohort_size AS retention
FROM j JOIN sizes USING (cm)
