-- Users rows decoded by the user field spec; a repeated key keeps its last value.
raw_users AS (
    SELECT doc_id, data, exported_at,
           CASE WHEN try(json_valid(data)) THEN json_type(data) = 'OBJECT' ELSE false END AS valid
    FROM users
), users_kv AS (
    SELECT *, CASE WHEN valid THEN list_reverse(json_keys(data)) END AS rk,
           CASE WHEN valid THEN list_reverse(json_extract(data, '$.*')) END AS rv
    FROM raw_users
), typed_users AS (
    SELECT doc_id, data, exported_at, valid,
           json_extract_string(rv[list_position(rk, 'id')], '$') AS id,
           CAST(trunc(try_cast(json_extract_string(rv[list_position(rk, 'user_last_activity')], '$._seconds')
                               AS DECIMAL(38, 9))) AS BIGINT) AS user_last_activity,
           CAST(trunc(try_cast(json_extract_string(rv[list_position(rk, 'user_signup_date')], '$._seconds')
                               AS DECIMAL(38, 9))) AS BIGINT) AS user_signup_date,
           CASE WHEN regexp_full_match(trim(json_extract_string(rv[list_position(rk, 'rating')], '$.stars')),
                                       '-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?')
                THEN try_cast(trim(json_extract_string(rv[list_position(rk, 'rating')], '$.stars')) AS DOUBLE)
           END AS rating,
           json_extract_string(rv[list_position(rk, 'business_name')], '$') AS business_name
    FROM users_kv
)
