-- The feature table under the legacy rules, as its chain of
-- per-feature frames left-joined to the users holding a credit row.
WITH {{_ledger_rows}}, {{_user_rows}},
t AS (SELECT user_id, ttype, amount, month(text_date) AS m FROM ledger),
anchor AS (SELECT user_id, CAST(sum(amount) AS DOUBLE) AS amount_of_credits FROM t WHERE ttype = 'credit' GROUP BY user_id),
debit_counts AS (SELECT user_id, CAST(count(*) AS BIGINT) AS n FROM t WHERE ttype = 'debit' AND user_id IS NOT NULL GROUP BY user_id),
debit_sums AS (SELECT user_id, CAST(sum(amount) AS DOUBLE) AS s FROM t WHERE ttype = 'debit' AND user_id IS NOT NULL GROUP BY user_id),
totals AS (SELECT user_id, CAST(sum(amount) AS DOUBLE) AS s, CAST(count(*) AS BIGINT) AS n FROM t WHERE user_id IS NOT NULL GROUP BY user_id),
monthly AS (SELECT user_id, m, CAST(sum(amount) AS DOUBLE) AS gmv, count(amount) AS n FROM t WHERE user_id IS NOT NULL GROUP BY user_id, m),
medians AS (SELECT user_id, CAST(quantile_disc(gmv, 0.5) AS DOUBLE) AS g, CAST(quantile_disc(n, 0.5) AS BIGINT) AS c,
                   CAST(count(m) AS BIGINT) AS months FROM monthly GROUP BY user_id),
profile AS (SELECT id AS user_id, avg(rating) AS rating, max(user_last_activity) AS last_s,
                   min(user_signup_date) AS signup_s FROM typed_users WHERE id IS NOT NULL GROUP BY id),
first_event AS (
    SELECT user_id, device_language AS language, city_geoIp AS city, app_version, device_model AS phone_model
    FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_id) AS rn FROM analytics WHERE user_id IS NOT NULL)
    WHERE rn = 1
)
SELECT a.user_id, a.amount_of_credits,
       dc.n AS no_of_credits, ds.s AS amount_of_debits, dc.n AS no_of_debits,
       tt.s AS amount_of_total_transactions, tt.n AS no_of_transactions,
       p.rating,
       make_timestamp(p.last_s * 1000000) AS user_last_activity,
       CAST(date_diff('day', CAST(make_timestamp(p.last_s * 1000000) AS DATE), DATE '2022-04-18') AS INTEGER)
           AS days_since_last_activity,
       CASE WHEN p.user_id IS NOT NULL THEN TIMESTAMP '2022-04-18 00:00:00' END AS created_at,
       CAST(date_diff('day', CAST(make_timestamp(p.signup_s * 1000000) AS DATE), DATE '2022-04-18') AS INTEGER)
           AS days_since_signup,
       f.language, f.city, f.app_version, f.phone_model,
       md.g AS calculated_fields_median_gmv_per_month, md.c AS calculated_fields_median_trans_per_month,
       md.months AS calculated_fields_months_transacting
FROM anchor a
LEFT JOIN debit_counts dc ON dc.user_id = a.user_id
LEFT JOIN debit_sums ds ON ds.user_id = a.user_id
LEFT JOIN totals tt ON tt.user_id = a.user_id
LEFT JOIN profile p ON p.user_id = a.user_id
LEFT JOIN first_event f ON f.user_id = a.user_id
LEFT JOIN medians md ON md.user_id = a.user_id
