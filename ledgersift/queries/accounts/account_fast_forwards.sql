WITH pairs AS (
    SELECT acct, count(*) AS n, avg((s.ts - r.ts) / 3600) AS hours
    FROM legs r JOIN legs s USING (acct, txn_date)
    WHERE NOT r.sent AND s.sent AND s.ts > r.ts GROUP BY acct
)
SELECT acct,
       coalesce(n, 0) AS fast_forward_count,
       coalesce(n, 0) / (received_count + 1e-6) AS fast_forward_ratio,
       coalesce(hours, 0) AS avg_time_to_forward_hours
FROM accounts LEFT JOIN pairs USING (acct)
