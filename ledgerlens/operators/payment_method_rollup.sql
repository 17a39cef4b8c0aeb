-- Rows and amounts by month, kind and method with subtotals and grand total.
WITH {{_ledger_rows}}
SELECT CAST(CASE grouping(month, kind, method) WHEN 0 THEN 3 WHEN 1 THEN 2 WHEN 3 THEN 1 ELSE 0 END AS INTEGER)
           AS level,
       month, kind, method, CAST(count(*) AS BIGINT) AS rows, CAST(sum(amount) AS DOUBLE) AS amount
FROM (SELECT strftime(text_date, '%Y-%m') AS month, kind, method, amount FROM ledger)
GROUP BY ROLLUP (month, kind, method)
