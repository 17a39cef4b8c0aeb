-- Current profile of each users doc_id, typed.
WITH {{_user_rows}}, d AS (SELECT DISTINCT * FROM typed_users),
r AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS versions,
             row_number() OVER (PARTITION BY doc_id ORDER BY exported_at DESC, data DESC NULLS LAST) AS rn FROM d)
SELECT doc_id, id, user_last_activity, user_signup_date, rating, exported_at, CAST(versions AS BIGINT) AS versions
FROM r WHERE rn = 1
