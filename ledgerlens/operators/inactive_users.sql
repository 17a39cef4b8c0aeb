-- Users with no entry in the 60 days before 2022-04-18.
WITH {{_ledger_rows}}, {{_user_rows}}, ids AS (
    SELECT DISTINCT id AS user_id FROM typed_users WHERE id IS NOT NULL
), last AS (
    SELECT user_id, max(creation_s) AS s FROM ledger
    WHERE creation_s < epoch(TIMESTAMP '2022-04-18 00:00:00') GROUP BY user_id
)
SELECT i.user_id, make_timestamp(l.s * 1000000) AS last_entry_at,
       CAST(date_diff('day', CAST(make_timestamp(l.s * 1000000) AS DATE), DATE '2022-04-18') AS INTEGER) AS days_inactive
FROM ids i LEFT JOIN last l ON l.user_id = i.user_id
WHERE l.s IS NULL OR l.s < epoch(TIMESTAMP '2022-02-17 00:00:00')
