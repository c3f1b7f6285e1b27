SELECT acct,
       count(*) FILTER (txn_time BETWEEN '01:00:00' AND '05:59:59') AS night_txn_count,
       night_txn_count / (count(*) + 1e-6) AS night_txn_ratio,
       count(*) FILTER ((txn_date % 7 + 7) % 7 IN (5, 6)) AS weekend_txn_count,
       weekend_txn_count / (count(*) + 1e-6) AS weekend_txn_ratio
FROM legs GROUP BY acct
