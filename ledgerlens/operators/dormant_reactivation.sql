-- Entry dates following the previous entry date by 30 days or more.
WITH {{_ledger_rows}}, d AS (
    SELECT DISTINCT user_id, CAST(make_timestamp(creation_s * 1000000) AS DATE) AS d
    FROM ledger WHERE user_id IS NOT NULL AND creation_s IS NOT NULL
), g AS (
    SELECT user_id, d AS return_date, lag(d) OVER (PARTITION BY user_id ORDER BY d) AS previous_date FROM d
)
SELECT user_id, return_date, previous_date, CAST(date_diff('day', previous_date, return_date) AS INTEGER) AS gap_days
FROM g WHERE date_diff('day', previous_date, return_date) >= 30
