WITH wakings AS (
    SELECT acct, txn_date AS wake_day,
           txn_date - lag(txn_date) OVER (PARTITION BY acct ORDER BY txn_date) - 1 AS idle_days
    FROM legs GROUP BY acct, txn_date
)
SELECT acct, wake_day, idle_days,
       count(*) AS txn_count_7d,
       coalesce(sum(amt) FILTER (sent), 0) AS sent_twd_7d,
       coalesce(sum(amt) FILTER (NOT sent), 0) AS received_twd_7d
FROM wakings JOIN legs USING (acct)
WHERE idle_days >= 30 AND txn_date BETWEEN wake_day AND wake_day + 6 GROUP BY ALL
