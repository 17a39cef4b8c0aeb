-- Distinct transaction types as written with row counts.
WITH {{_ledger_rows}}
SELECT ttype AS transaction_type, CAST(count(*) AS BIGINT) AS rows FROM ledger GROUP BY ttype
