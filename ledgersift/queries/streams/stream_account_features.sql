SELECT acct,
       count(*) FILTER (sent) AS sent_count,
       count(*) FILTER (NOT sent) AS received_count,
       coalesce(sum(amt) FILTER (sent), 0) AS total_sent_twd,
       coalesce(sum(amt) FILTER (NOT sent), 0) AS total_received_twd,
       count(DISTINCT other) FILTER (NOT sent) AS in_degree,
       count(DISTINCT other) FILTER (sent) AS out_degree,
       min(txn_date) AS first_day,
       max(txn_date) AS last_day
FROM legs GROUP BY acct
