-- The calculated monthly fields of every transacting user.
WITH params AS (SELECT DATE '2022-04-18' AS as_of),
tx_src AS (SELECT * FROM transactions), users_src AS (SELECT * FROM users), events_src AS (SELECT * FROM analytics),
{{_feature_chain}}
SELECT user_id, calculated_fields_median_gmv_per_month, calculated_fields_median_trans_per_month,
       calculated_fields_months_transacting
FROM features ORDER BY user_id
