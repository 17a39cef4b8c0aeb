-- First 20 transactions rows in (doc_id, exported_at, timestamp, data) order, documents cut to 50 characters.
SELECT CAST(row_number() OVER (ORDER BY doc_id NULLS FIRST, exported_at NULLS FIRST, "timestamp" NULLS FIRST,
                                        data NULLS FIRST) AS INTEGER) AS row_no,
       doc_id, "timestamp", substr(data, 1, 50) AS data_preview, exported_at
FROM transactions
QUALIFY row_no <= 20
