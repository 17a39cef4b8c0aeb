-- Monthly statement of every account over current entries.
WITH {{_ledger_rows}}, m AS (
    SELECT user_id, customer_id, date_trunc('month', CAST(make_timestamp(creation_s * 1000000) AS DATE)) AS month,
           sum(CASE WHEN ttype = 'credit' THEN coalesce(amount, 0) ELSE 0 END) AS credits,
           sum(CASE WHEN ttype = 'debit' THEN coalesce(amount, 0) ELSE 0 END) AS debits,
           count(*) AS entries
    FROM current_ledger
    WHERE user_id IS NOT NULL AND customer_id IS NOT NULL AND ttype IN ('credit', 'debit')
    GROUP BY ALL
), c AS (
    SELECT *, sum(credits - debits) OVER (PARTITION BY user_id, customer_id ORDER BY month NULLS FIRST
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS closing
    FROM m
)
SELECT user_id, customer_id, strftime(month, '%Y-%m') AS month,
       CAST(closing - (credits - debits) AS DOUBLE) AS opening_balance, CAST(credits AS DOUBLE) AS credits,
       CAST(debits AS DOUBLE) AS debits, CAST(closing AS DOUBLE) AS closing_balance, CAST(entries AS BIGINT) AS entries
FROM c
