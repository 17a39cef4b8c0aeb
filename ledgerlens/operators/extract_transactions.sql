-- Transactions rows typed by the transaction field spec.
WITH {{_ledger_rows}}
SELECT doc_id, ts_text AS "timestamp", exported_at, amount, creation_s AS creation_timestamp,
       balance AS customer_net_balance_after_transaction,
       json_extract_string(note_json, '$') AS note, transaction_s AS transaction_timestamp,
       ttype AS transaction_type, method AS type, user_id
FROM ledger
