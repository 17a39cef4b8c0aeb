-- $.rating.stars of every user document as text, 'none' where unreachable.
WITH {{_user_rows}}, r AS (SELECT doc_id, exported_at, rv[list_position(rk, 'rating')] AS parent FROM users_kv)
SELECT doc_id, exported_at,
       CASE WHEN json_type(parent) = 'OBJECT' AND list_contains(json_keys(parent), 'stars')
            THEN json_extract_string(parent, '$.stars') ELSE 'none' END AS value
FROM r
