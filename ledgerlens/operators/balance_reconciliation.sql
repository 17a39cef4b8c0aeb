-- Current entries whose stated balance differs from the recomputed one by more than 0.005.
WITH {{_ledger_rows}}, e AS (
    SELECT doc_id, user_id, customer_id, creation_s, balance,
           CASE WHEN ttype = 'debit' THEN -coalesce(amount, 0) ELSE coalesce(amount, 0) END AS signed
    FROM current_ledger
    WHERE user_id IS NOT NULL AND customer_id IS NOT NULL AND ttype IN ('credit', 'debit')
), r AS (
    SELECT *, sum(signed) OVER (PARTITION BY user_id, customer_id ORDER BY creation_s NULLS FIRST, doc_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
    FROM e
)
SELECT doc_id, user_id, customer_id, CAST(balance AS DOUBLE) AS stated_balance, CAST(running AS DOUBLE) AS running_net,
       CAST(balance - running AS DOUBLE) AS difference
FROM r WHERE balance IS NOT NULL AND abs(balance - running) > 0.005
