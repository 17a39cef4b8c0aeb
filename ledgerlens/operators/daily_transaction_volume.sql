-- Per UTC transaction day and kind over current versions: rows, amount, users.
WITH {{_ledger_rows}}
SELECT CAST(make_timestamp(transaction_s * 1000000) AS DATE) AS day, kind,
       CAST(count(*) AS BIGINT) AS rows, CAST(sum(amount) AS DOUBLE) AS amount,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM current_ledger GROUP BY ALL
