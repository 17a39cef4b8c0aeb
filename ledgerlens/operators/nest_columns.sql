-- Feature table with the three calculated fields packed in one record.
WITH params AS (SELECT DATE '2022-04-18' AS as_of),
tx_src AS (SELECT * FROM transactions), users_src AS (SELECT * FROM users), events_src AS (SELECT * FROM analytics),
{{_feature_chain}}
SELECT * EXCLUDE (calculated_fields_median_gmv_per_month, calculated_fields_median_trans_per_month,
                  calculated_fields_months_transacting),
       struct_pack(median_gmv_per_month := calculated_fields_median_gmv_per_month,
                   median_trans_per_month := calculated_fields_median_trans_per_month,
                   months_transacting := calculated_fields_months_transacting) AS calculated_fields
FROM features
