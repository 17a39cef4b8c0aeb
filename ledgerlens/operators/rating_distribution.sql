-- Users per current rating value.
WITH {{_user_rows}}, r AS (
    SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY exported_at DESC, data DESC NULLS LAST) AS rn
    FROM typed_users)
SELECT rating, CAST(count(*) AS BIGINT) AS users FROM r WHERE rn = 1 GROUP BY rating
