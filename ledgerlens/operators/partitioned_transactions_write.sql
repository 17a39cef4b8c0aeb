-- Rows per UTC creation month of the typed transactions.
WITH {{_ledger_rows}}
SELECT strftime(make_timestamp(creation_s * 1000000), '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS rows
FROM ledger GROUP BY 1
