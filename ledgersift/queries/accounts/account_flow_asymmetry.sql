WITH flows AS (
    SELECT acct,
           count(*) FILTER (sent) AS s,
           count(*) FILTER (NOT sent) AS r,
           count(*) FILTER (sent AND txn_date > cutoff - 7) AS s7,
           count(*) FILTER (NOT sent AND txn_date > cutoff - 7) AS r7,
           coalesce(sum(amt) FILTER (sent), 0) AS paid,
           coalesce(sum(amt) FILTER (NOT sent), 0) AS got
    FROM legs, bounds GROUP BY acct
)
SELECT acct,
       if(s > 0 AND r > 0, r / (s + 1e-6), 0) AS receive_send_ratio,
       if(s > 0 AND r > 0, (r - s) / (r + s + 1e-6), 0) AS receive_dominance,
       if(s > 0 AND r > 0, got / (paid + 1e-6), 0) AS received_value_ratio,
       r7 / (r + 1e-6) AS recent_receive_ratio_7d,
       s7 / (s + 1e-6) AS recent_send_ratio_7d,
       if(s7 > 0 AND r7 > 0, r7 / (r + 1e-6) - s7 / (s + 1e-6), 0) AS asymmetry_change_7d
FROM flows
