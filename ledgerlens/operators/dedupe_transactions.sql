-- Current version of each document with its count of distinct rows.
WITH d AS (SELECT DISTINCT doc_id, "timestamp", data, exported_at FROM transactions),
r AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS versions,
             row_number() OVER (PARTITION BY doc_id ORDER BY exported_at DESC, data DESC NULLS LAST,
                                "timestamp" DESC NULLS LAST) AS rn FROM d)
SELECT doc_id, "timestamp", data, exported_at, CAST(versions AS BIGINT) AS versions FROM r WHERE rn = 1
