-- The feature table as a chain of per-feature frames left-joined on the user,
-- over the inputs tx_src, users_src and events_src (DuckDB dialect).
-- The including query defines params(as_of); the run stamp is 2022-04-18 00:00:00 UTC.
tx AS (
    SELECT "timestamp" AS ts_text,
           CASE WHEN try(json_valid(data)) AND json_type(data) = 'OBJECT' THEN data END AS d
    FROM tx_src
), tx_kv AS (
    SELECT ts_text, list_reverse(json_keys(d)) AS rk, list_reverse(json_extract(d, '$.*')) AS rv
    FROM tx
), t AS (
    SELECT json_extract_string(rv[list_position(rk, 'user_id')], '$') AS user_id,
           json_extract_string(rv[list_position(rk, 'transaction_type')], '$') AS ttype,
           CASE WHEN regexp_full_match(trim(json_extract_string(rv[list_position(rk, 'amount')], '$')),
                                       '-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?')
                THEN CAST(trim(json_extract_string(rv[list_position(rk, 'amount')], '$')) AS DECIMAL(18, 2))
           END AS amount,
           CASE WHEN regexp_matches(ts_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN date_trunc('month', try_cast(substr(ts_text, 1, 10) AS DATE)) END AS month
    FROM tx_kv
), t_users AS (
    SELECT DISTINCT user_id FROM t WHERE user_id IS NOT NULL
), credits AS (
    SELECT user_id, CAST(sum(amount) FILTER (WHERE ttype = 'credit') AS DOUBLE) AS amount_of_credits,
           CAST(count(*) FILTER (WHERE ttype = 'credit') AS BIGINT) AS no_of_credits
    FROM t WHERE user_id IS NOT NULL GROUP BY user_id
), debits AS (
    SELECT user_id, CAST(sum(amount) FILTER (WHERE ttype = 'debit') AS DOUBLE) AS amount_of_debits,
           CAST(count(*) FILTER (WHERE ttype = 'debit') AS BIGINT) AS no_of_debits
    FROM t WHERE user_id IS NOT NULL GROUP BY user_id
), totals AS (
    SELECT user_id, CAST(sum(amount) AS DOUBLE) AS amount_of_total_transactions,
           CAST(count(*) AS BIGINT) AS no_of_transactions
    FROM t WHERE user_id IS NOT NULL GROUP BY user_id
), monthly AS (
    SELECT user_id, month, CAST(sum(amount) AS DOUBLE) AS gmv, count(amount) AS n
    FROM t WHERE user_id IS NOT NULL GROUP BY user_id, month
), medians AS (
    SELECT user_id,
           CAST(quantile_disc(gmv, 0.5) AS DOUBLE) AS calculated_fields_median_gmv_per_month,
           CAST(quantile_disc(n, 0.5) AS BIGINT) AS calculated_fields_median_trans_per_month,
           CAST(count(month) AS BIGINT) AS calculated_fields_months_transacting
    FROM monthly GROUP BY user_id
), us AS (
    SELECT CASE WHEN try(json_valid(data)) AND json_type(data) = 'OBJECT' THEN data END AS d FROM users_src
), us_kv AS (
    SELECT list_reverse(json_keys(d)) AS rk, list_reverse(json_extract(d, '$.*')) AS rv FROM us
), u AS (
    SELECT json_extract_string(rv[list_position(rk, 'id')], '$') AS id,
           CAST(trunc(try_cast(json_extract_string(rv[list_position(rk, 'user_last_activity')], '$._seconds')
                               AS DECIMAL(38, 9))) AS BIGINT) AS last_s,
           CAST(trunc(try_cast(json_extract_string(rv[list_position(rk, 'user_signup_date')], '$._seconds')
                               AS DECIMAL(38, 9))) AS BIGINT) AS signup_s,
           CASE WHEN regexp_full_match(trim(json_extract_string(rv[list_position(rk, 'rating')], '$.stars')),
                                       '-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?')
                THEN try_cast(trim(json_extract_string(rv[list_position(rk, 'rating')], '$.stars')) AS DOUBLE)
           END AS stars
    FROM us_kv
), rating AS (
    SELECT id AS user_id, avg(stars) AS rating FROM u WHERE id IS NOT NULL GROUP BY id
), activity AS (
    SELECT id AS user_id, max(last_s) AS last_s FROM u WHERE id IS NOT NULL GROUP BY id
), signup AS (
    SELECT id AS user_id, min(signup_s) AS signup_s FROM u WHERE id IS NOT NULL GROUP BY id
), first_event AS (
    SELECT user_id, device_language AS language, city_geoIp AS city, app_version, device_model AS phone_model
    FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_id) AS rn
          FROM events_src WHERE user_id IS NOT NULL)
    WHERE rn = 1
), features AS (
SELECT tu.user_id,
       c.amount_of_credits, c.no_of_credits, d.amount_of_debits, d.no_of_debits,
       tt.amount_of_total_transactions, tt.no_of_transactions,
       r.rating,
       make_timestamp(a.last_s * 1000000) AS user_last_activity,
       CAST(date_diff('day', CAST(make_timestamp(a.last_s * 1000000) AS DATE), (SELECT as_of FROM params)) AS INTEGER)
           AS days_since_last_activity,
       TIMESTAMP '2022-04-18 00:00:00' AS created_at,
       CAST(date_diff('day', CAST(make_timestamp(s.signup_s * 1000000) AS DATE), (SELECT as_of FROM params)) AS INTEGER)
           AS days_since_signup,
       f.language, f.city, f.app_version, f.phone_model,
       m.calculated_fields_median_gmv_per_month, m.calculated_fields_median_trans_per_month,
       m.calculated_fields_months_transacting
FROM t_users tu
LEFT JOIN credits c ON c.user_id = tu.user_id
LEFT JOIN debits d ON d.user_id = tu.user_id
LEFT JOIN totals tt ON tt.user_id = tu.user_id
LEFT JOIN rating r ON r.user_id = tu.user_id
LEFT JOIN activity a ON a.user_id = tu.user_id
LEFT JOIN signup s ON s.user_id = tu.user_id
LEFT JOIN first_event f ON f.user_id = tu.user_id
LEFT JOIN medians m ON m.user_id = tu.user_id
)
