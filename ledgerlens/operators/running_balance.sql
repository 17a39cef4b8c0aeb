-- Running balance of each account after every current entry.
WITH {{_ledger_rows}}, e AS (
    SELECT doc_id, user_id, customer_id, creation_s,
           CASE WHEN ttype = 'debit' THEN -coalesce(amount, 0) ELSE coalesce(amount, 0) END AS signed
    FROM current_ledger
    WHERE user_id IS NOT NULL AND customer_id IS NOT NULL AND ttype IN ('credit', 'debit')
)
SELECT doc_id, user_id, customer_id, make_timestamp(creation_s * 1000000) AS created_at,
       CAST(signed AS DOUBLE) AS signed_amount,
       CAST(sum(signed) OVER (PARTITION BY user_id, customer_id ORDER BY creation_s NULLS FIRST, doc_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS running_net
FROM e
