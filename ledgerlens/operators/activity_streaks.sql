-- Longest and current (ending 2022-04-17) runs of consecutive active days per user.
WITH {{_ledger_rows}}, d AS (
    SELECT DISTINCT user_id, CAST(make_timestamp(creation_s * 1000000) AS DATE) AS d
    FROM current_ledger
    WHERE user_id IS NOT NULL AND creation_s IS NOT NULL
      AND CAST(make_timestamp(creation_s * 1000000) AS DATE) <= DATE '2022-04-17'
), i AS (
    SELECT user_id, d, d - CAST(row_number() OVER (PARTITION BY user_id ORDER BY d) AS INTEGER) AS island FROM d
), r AS (
    SELECT user_id, island, count(*) AS length, max(d) AS last_day FROM i GROUP BY ALL
)
SELECT user_id, CAST(max(length) AS BIGINT) AS longest_streak,
       CAST(coalesce(max(length) FILTER (WHERE last_day = DATE '2022-04-17'), 0) AS BIGINT) AS current_streak,
       max(last_day) AS last_active_day
FROM r GROUP BY user_id
