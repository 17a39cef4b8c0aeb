-- Per month and type as written: rows and share of the month's rows.
WITH {{_ledger_rows}}, c AS (
    SELECT strftime(text_date, '%Y-%m') AS month, ttype AS transaction_type, count(*) AS rows
    FROM ledger GROUP BY ALL
)
SELECT month, transaction_type, CAST(rows AS BIGINT) AS rows,
       rows / sum(rows) OVER (PARTITION BY month) AS share
FROM c
