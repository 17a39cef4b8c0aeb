-- Per export day: rows, rows more than two days late, largest lag in days.
WITH {{_ledger_rows}}, r AS (
    SELECT CAST(exported_at AS DATE) AS export_day,
           (epoch_us(exported_at) / 1e6 - creation_s) / 86400.0 AS lag_days
    FROM ledger
)
SELECT export_day, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE lag_days > 2) AS BIGINT) AS late_rows,
       max(lag_days) AS max_lag_days
FROM r GROUP BY export_day
