-- Business names held by several accounts, trimmed and lower-cased.
WITH {{_user_rows}}, r AS (
    SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY exported_at DESC, data DESC NULLS LAST) AS rn
    FROM typed_users),
n AS (SELECT doc_id, lower(regexp_replace(business_name, '^\s+|\s+$', '', 'g')) AS name FROM r WHERE rn = 1)
SELECT name, CAST(count(*) AS BIGINT) AS accounts, min(doc_id) AS first_account
FROM n WHERE name IS NOT NULL AND name <> '' GROUP BY name HAVING count(*) >= 2
