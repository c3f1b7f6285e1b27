SELECT a.from_acct AS source_acct, b.to_acct AS target_acct,
       count(DISTINCT a.to_acct) AS intermediary_count,
       count(DISTINCT a.to_acct) FILTER (a.to_acct IN (FROM alerted)) AS alerted_intermediaries,
       min(a.txn_date) AS first_day, max(a.txn_date) AS last_day
FROM tx a JOIN tx b ON b.from_acct = a.to_acct AND b.txn_date = a.txn_date AND b.clock > a.clock
WHERE a.from_acct <> a.to_acct AND b.from_acct <> b.to_acct AND a.from_acct <> b.to_acct
GROUP BY source_acct, target_acct
HAVING intermediary_count >= 2
