SELECT acct, txn_date, count(*) AS pair_count,
       min(s.ts - r.ts) AS min_seconds_to_forward,
       avg(s.ts - r.ts) AS avg_seconds_to_forward
FROM legs r JOIN legs s USING (acct, txn_date)
WHERE NOT r.sent AND s.sent AND s.ts > r.ts GROUP BY acct, txn_date
