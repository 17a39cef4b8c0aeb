-- Word occurrences and notes per word over current notes that are JSON strings.
WITH {{_ledger_rows}}, n AS (
    SELECT row_number() OVER () AS nid, lower(json_extract_string(note_json, '$')) AS note
    FROM current_ledger WHERE json_type(note_json) = 'VARCHAR'),
w AS (SELECT nid, unnest(regexp_extract_all(note, '[\p{L}\p{M}\p{Nd}]+')) AS word FROM n)
SELECT word, CAST(count(*) AS BIGINT) AS occurrences, CAST(count(DISTINCT nid) AS BIGINT) AS notes
FROM w GROUP BY word
