-- Net credits minus debits per user and customer over current versions.
WITH {{_ledger_rows}}
SELECT user_id, customer_id,
       CAST(sum(CASE WHEN ttype = 'debit' THEN -coalesce(amount, 0) ELSE coalesce(amount, 0) END) AS DOUBLE) AS net,
       CAST(count(*) AS BIGINT) AS entries,
       make_timestamp(max(creation_s) * 1000000) AS last_entry_at
FROM current_ledger
WHERE user_id IS NOT NULL AND customer_id IS NOT NULL AND ttype IN ('credit', 'debit')
GROUP BY user_id, customer_id
