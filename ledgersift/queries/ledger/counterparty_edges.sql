WITH edges AS (
    SELECT from_acct, to_acct, count(*) AS transfer_count, coalesce(sum(amt), 0) AS total_twd,
           min(txn_date) AS first_day, max(txn_date) AS last_day
    FROM tx WHERE from_acct IS NOT NULL AND to_acct IS NOT NULL GROUP BY ALL
)
SELECT e.*, coalesce(r.transfer_count, 0) AS reverse_count, coalesce(r.total_twd, 0) AS reverse_total_twd
FROM edges e LEFT JOIN edges r ON r.from_acct = e.to_acct AND r.to_acct = e.from_acct
