-- Transactions rows decoded the way the ledger analyses read them: a repeated
-- key keeps its last value, invalid documents give null fields.
raw_tx AS (
    SELECT doc_id, "timestamp" AS ts_text, data, exported_at,
           CASE WHEN try(json_valid(data)) THEN json_type(data) = 'OBJECT' ELSE false END AS valid
    FROM transactions
), tx_kv AS (
    SELECT *, CASE WHEN valid THEN list_reverse(json_keys(data)) END AS rk,
           CASE WHEN valid THEN list_reverse(json_extract(data, '$.*')) END AS rv
    FROM raw_tx
), tx_fields AS (
    SELECT doc_id, ts_text, data, exported_at, valid,
           json_extract_string(rv[list_position(rk, 'user_id')], '$') AS user_id,
           json_extract_string(rv[list_position(rk, 'transaction_type')], '$') AS ttype,
           json_extract_string(rv[list_position(rk, 'type')], '$') AS method,
           json_extract_string(rv[list_position(rk, 'customer_id')], '$') AS customer_id,
           rv[list_position(rk, 'note')] AS note_json,
           trim(json_extract_string(rv[list_position(rk, 'amount')], '$')) AS amount_text,
           trim(json_extract_string(rv[list_position(rk, 'customer_net_balance_after_transaction')], '$'))
               AS balance_text,
           CAST(trunc(try_cast(json_extract_string(rv[list_position(rk, 'creation_timestamp')], '$._seconds')
                               AS DECIMAL(38, 9))) AS BIGINT) AS creation_s,
           CAST(trunc(try_cast(json_extract_string(rv[list_position(rk, 'transaction_timestamp')], '$._seconds')
                               AS DECIMAL(38, 9))) AS BIGINT) AS transaction_s
    FROM tx_kv
), ledger AS (
    SELECT *,
           CASE WHEN regexp_full_match(amount_text, '-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?')
                THEN CAST(amount_text AS DECIMAL(26, 6)) END AS amount,
           CASE WHEN regexp_full_match(balance_text, '-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?')
                THEN CAST(balance_text AS DECIMAL(26, 6)) END AS balance,
           CASE WHEN regexp_matches(ts_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_cast(substr(ts_text, 1, 10) AS DATE) END AS text_date,
           CASE WHEN ttype = 'credit' THEN 'credit' WHEN ttype = 'debit' THEN 'debit' ELSE 'other' END AS kind
    FROM tx_fields
), current_ledger AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY doc_id
                                     ORDER BY exported_at DESC, data DESC NULLS LAST, ts_text DESC NULLS LAST) AS rn
        FROM ledger)
    WHERE rn = 1
)
