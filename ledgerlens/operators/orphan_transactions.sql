-- Transactions of user ids unknown to the users export.
WITH {{_ledger_rows}}, {{_user_rows}}
SELECT user_id, CAST(count(*) AS BIGINT) AS rows, CAST(sum(amount) AS DOUBLE) AS amount,
       make_timestamp(min(creation_s) * 1000000) AS first_seen, make_timestamp(max(creation_s) * 1000000) AS last_seen
FROM ledger
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM typed_users WHERE id IS NOT NULL)
GROUP BY user_id
