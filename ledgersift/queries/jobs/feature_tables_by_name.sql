SELECT basic.*, active_days, last_active_day, night_txn_count
FROM basic JOIN (
    SELECT acct, count(DISTINCT txn_date) AS active_days, max(txn_date) AS last_active_day,
           count(*) FILTER (clock // 3600 BETWEEN 1 AND 5) AS night_txn_count
    FROM legs GROUP BY acct
) USING (acct)
