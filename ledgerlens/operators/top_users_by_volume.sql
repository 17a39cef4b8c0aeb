-- Top 100 users by total amount over current versions.
WITH {{_ledger_rows}}, t AS (
    SELECT user_id, sum(amount) AS total, count(*) AS rows FROM current_ledger
    WHERE user_id IS NOT NULL GROUP BY user_id HAVING sum(amount) IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY total DESC, user_id) AS INTEGER) AS rank, user_id,
       CAST(total AS DOUBLE) AS total_amount, CAST(rows AS BIGINT) AS rows
FROM t QUALIFY rank <= 100
