SELECT acct,
       count(*) FILTER (sent AND is_self_txn = 'Y') AS self_txn_count,
       self_txn_count / (count(*) FILTER (sent) + 1e-6) AS self_txn_ratio,
       coalesce(sum(amt) FILTER (sent AND is_self_txn = 'Y'), 0) AS total_self_txn_amount,
       coalesce(avg(amt) FILTER (sent AND is_self_txn = 'Y'), 0) AS avg_self_txn_amount
FROM legs GROUP BY acct
