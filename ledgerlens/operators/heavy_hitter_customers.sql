-- The 50 customers with the most ledger rows.
WITH {{_ledger_rows}}
SELECT customer_id, CAST(count(*) AS BIGINT) AS est_entries FROM ledger WHERE customer_id IS NOT NULL
GROUP BY customer_id ORDER BY est_entries DESC, customer_id LIMIT 50
