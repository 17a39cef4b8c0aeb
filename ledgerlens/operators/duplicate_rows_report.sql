-- Repetition in the users and transactions exports.
WITH ud AS (SELECT doc_id, data, exported_at, count(*) AS copies FROM users GROUP BY ALL),
td AS (SELECT doc_id, "timestamp", data, exported_at, count(*) AS copies FROM transactions GROUP BY ALL),
per AS (
    SELECT 'users' AS table_name, doc_id, count(*) AS n, sum(copies) AS total FROM ud GROUP BY doc_id
    UNION ALL
    SELECT 'transactions', doc_id, count(*), sum(copies) FROM td GROUP BY doc_id
)
SELECT table_name, CAST(sum(total) AS BIGINT) AS rows, CAST(sum(n) AS BIGINT) AS distinct_rows,
       CAST(sum(total) - sum(n) AS BIGINT) AS repeated_rows,
       CAST(count(*) FILTER (WHERE n >= 2) AS BIGINT) AS multi_version_ids, CAST(max(n) AS BIGINT) AS max_versions
FROM per GROUP BY table_name
