-- $.note of every transactions document as text.
WITH {{_ledger_rows}}
SELECT doc_id, exported_at, json_extract_string(note_json, '$') AS value FROM ledger
