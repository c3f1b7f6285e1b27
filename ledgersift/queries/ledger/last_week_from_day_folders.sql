SELECT acct,
       count(*) FILTER (sent) AS sent_count, count(*) FILTER (NOT sent) AS received_count,
       coalesce(sum(amt) FILTER (sent), 0) AS sent_twd, coalesce(sum(amt) FILTER (NOT sent), 0) AS received_twd
FROM legs, bounds WHERE txn_date > cutoff - 7
GROUP BY acct
