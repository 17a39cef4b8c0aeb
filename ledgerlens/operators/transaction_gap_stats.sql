-- Per user: entries and the lower median and largest gap in days.
WITH {{_ledger_rows}}, s AS (
    SELECT user_id, creation_s,
           creation_s - lag(creation_s) OVER (PARTITION BY user_id ORDER BY creation_s) AS gap
    FROM current_ledger WHERE user_id IS NOT NULL AND creation_s IS NOT NULL
)
SELECT user_id, CAST(count(*) AS BIGINT) AS entries,
       quantile_disc(gap, 0.5) / 86400.0 AS median_gap_days, max(gap) / 86400.0 AS max_gap_days
FROM s GROUP BY user_id
