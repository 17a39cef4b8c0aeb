-- Open customer balances per user by days since the last entry (as of 2022-04-18).
WITH {{_ledger_rows}}, b AS (
    SELECT user_id, customer_id,
           sum(CASE WHEN ttype = 'debit' THEN -coalesce(amount, 0) ELSE coalesce(amount, 0) END) AS net,
           max(creation_s) AS last_s
    FROM current_ledger
    WHERE user_id IS NOT NULL AND customer_id IS NOT NULL AND ttype IN ('credit', 'debit')
    GROUP BY user_id, customer_id
), a AS (
    SELECT *, date_diff('day', CAST(make_timestamp(last_s * 1000000) AS DATE), DATE '2022-04-18') AS age FROM b
    WHERE net <> 0
)
SELECT user_id,
       CASE WHEN last_s IS NULL THEN NULL WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60'
            WHEN age <= 90 THEN '61-90' ELSE '91+' END AS bucket,
       CAST(count(*) AS BIGINT) AS accounts, CAST(sum(net) AS DOUBLE) AS net_total
FROM a GROUP BY ALL
