-- Distinct profile versions with the period each was current.
WITH {{_user_rows}}, d AS (SELECT DISTINCT * FROM typed_users),
r AS (SELECT *, row_number() OVER w AS version_no, lead(exported_at) OVER w AS valid_to FROM d
      WINDOW w AS (PARTITION BY doc_id ORDER BY exported_at, data NULLS FIRST))
SELECT doc_id, CAST(version_no AS INTEGER) AS version_no, exported_at AS valid_from, valid_to, id,
       user_last_activity, user_signup_date, rating
FROM r
