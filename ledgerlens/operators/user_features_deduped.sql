-- Feature table over the current version of each transaction document and
-- the distinct users rows.
WITH params AS (SELECT DATE '2022-04-18' AS as_of),
tx_src AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY exported_at DESC, data DESC NULLS LAST,
                                     "timestamp" DESC NULLS LAST) AS rn
        FROM transactions)
    WHERE rn = 1
),
users_src AS (SELECT DISTINCT * FROM users), events_src AS (SELECT * FROM analytics),
{{_feature_chain}}
SELECT * FROM features
