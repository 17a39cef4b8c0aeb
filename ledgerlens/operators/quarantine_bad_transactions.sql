-- Unusable transactions rows with the first failing reason.
WITH {{_ledger_rows}}, r AS (
    SELECT doc_id, exported_at, data,
           CASE WHEN NOT valid THEN 'invalid_json'
                WHEN user_id IS NULL OR user_id = '' THEN 'missing_user_id'
                WHEN amount IS NULL THEN 'bad_amount'
                WHEN ttype IS DISTINCT FROM 'credit' AND ttype IS DISTINCT FROM 'debit' THEN 'unknown_type'
           END AS reason
    FROM ledger)
SELECT * FROM r WHERE reason IS NOT NULL
