WITH sides AS (
    SELECT DISTINCT msg_id, load_date, txn_date, unnest([from_acct, to_acct]) AS acct FROM transfer_feed
)
SELECT late.load_date, acct, known.txn_date,
       count(DISTINCT msg_id) AS late_messages,
       count(DISTINCT msg_id) FILTER (late.txn_date = known.txn_date) AS same_day_messages,
       min(late.txn_date) AS earliest_late_day
FROM sides late
JOIN (SELECT acct, txn_date, load_date FROM sides UNION SELECT acct, txn_date, NULL FROM legs) known USING (acct)
WHERE late.txn_date < late.load_date AND known.txn_date >= late.txn_date
  AND (known.load_date IS NULL OR known.load_date < late.load_date)
GROUP BY late.load_date, acct, known.txn_date
