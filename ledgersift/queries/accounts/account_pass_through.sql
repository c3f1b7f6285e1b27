WITH recent AS (
    SELECT acct, count(DISTINCT other) FILTER (NOT sent AND txn_date > cutoff - 7) AS senders
    FROM legs, bounds GROUP BY acct
)
SELECT acct, pass_through_day_count,
       pass_through_day_count / (sent_count + received_count + 1e-6) AS pass_through_ratio,
       (sent_count + received_count) / (greatest(pass_through_day_count, 1) + 1) AS txn_per_day,
       pass_through_day_count / (senders + 1e-6) AS pass_through_per_sender
FROM accounts JOIN recent USING (acct)
