-- Failing rows per validation rule of users and transactions.
WITH {{_ledger_rows}}, {{_user_rows}},
u AS (
    SELECT count(*) AS total,
           count(*) FILTER (WHERE NOT valid) AS invalid_json,
           count(*) FILTER (WHERE valid AND id IS NULL) AS missing_id,
           count(*) FILTER (WHERE valid AND rating IS NOT NULL AND (rating < 1 OR rating > 5)) AS rating_out_of_range,
           count(*) FILTER (WHERE valid AND user_last_activity > epoch(TIMESTAMP '2022-04-18 00:00:00'))
               AS future_activity
    FROM typed_users
), ur AS (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM users)),
t AS (
    SELECT count(*) AS total,
           count(*) FILTER (WHERE NOT valid) AS invalid_json,
           count(*) FILTER (WHERE valid AND user_id IS NULL) AS missing_user_id,
           count(*) FILTER (WHERE valid AND amount IS NULL) AS bad_amount,
           count(*) FILTER (WHERE valid AND amount < 0) AS negative_amount,
           count(*) FILTER (WHERE valid AND ttype IS DISTINCT FROM 'credit' AND ttype IS DISTINCT FROM 'debit')
               AS unknown_type,
           count(*) FILTER (WHERE valid AND text_date IS NULL) AS bad_timestamp
    FROM ledger
), tr AS (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM transactions))
SELECT 'users' AS table_name, rule, CAST(failing AS BIGINT) AS failing_rows, CAST(total AS BIGINT) AS total_rows
FROM u, ur, (VALUES ('invalid_json'), ('missing_id'), ('rating_out_of_range'), ('future_activity'), ('repeated_row'))
    AS v(rule),
LATERAL (SELECT CASE rule WHEN 'invalid_json' THEN u.invalid_json WHEN 'missing_id' THEN u.missing_id
                WHEN 'rating_out_of_range' THEN u.rating_out_of_range WHEN 'future_activity' THEN u.future_activity
                ELSE u.total - ur.n END AS failing)
UNION ALL
SELECT 'transactions', rule, CAST(failing AS BIGINT), CAST(total AS BIGINT)
FROM t, tr, (VALUES ('invalid_json'), ('missing_user_id'), ('bad_amount'), ('negative_amount'), ('unknown_type'),
                    ('bad_timestamp'), ('repeated_row')) AS v(rule),
LATERAL (SELECT CASE rule WHEN 'invalid_json' THEN t.invalid_json WHEN 'missing_user_id' THEN t.missing_user_id
                WHEN 'bad_amount' THEN t.bad_amount WHEN 'negative_amount' THEN t.negative_amount
                WHEN 'unknown_type' THEN t.unknown_type WHEN 'bad_timestamp' THEN t.bad_timestamp
                ELSE t.total - tr.n END AS failing)
