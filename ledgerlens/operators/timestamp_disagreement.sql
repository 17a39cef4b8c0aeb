-- Rows whose timestamp text names another day than the creation second.
WITH {{_ledger_rows}}
SELECT doc_id, exported_at, ts_text AS "timestamp", text_date,
       CAST(make_timestamp(creation_s * 1000000) AS DATE) AS creation_date
FROM ledger
WHERE text_date IS NOT NULL AND creation_s IS NOT NULL
  AND text_date <> CAST(make_timestamp(creation_s * 1000000) AS DATE)
