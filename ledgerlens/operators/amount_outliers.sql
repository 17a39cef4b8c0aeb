-- Current entries whose amount exceeds the user's mean by three standard deviations.
WITH {{_ledger_rows}}, r AS (
    SELECT doc_id, user_id, CAST(amount AS DOUBLE) AS amount FROM current_ledger
    WHERE user_id IS NOT NULL AND amount IS NOT NULL AND ttype IN ('credit', 'debit')
), s AS (
    SELECT user_id, avg(amount) AS user_mean, stddev_pop(amount) AS user_stddev FROM r
    GROUP BY user_id HAVING count(*) >= 10
)
SELECT r.doc_id, r.user_id, r.amount, s.user_mean, s.user_stddev
FROM r JOIN s USING (user_id) WHERE r.amount > s.user_mean + 3 * s.user_stddev
