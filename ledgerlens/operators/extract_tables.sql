-- Rows in, rows staged and bad documents per export table.
WITH {{_ledger_rows}}, {{_user_rows}}
SELECT 'users' AS table_name, CAST(count(*) AS BIGINT) AS rows_in, CAST(count(*) AS BIGINT) AS rows_out,
       CAST(count(*) FILTER (WHERE NOT valid) AS BIGINT) AS bad_documents FROM typed_users
UNION ALL
SELECT 'transactions', count(*), count(*), count(*) FILTER (WHERE NOT valid) FROM ledger
UNION ALL
SELECT 'analytics', count(*), count(*), 0 FROM analytics
