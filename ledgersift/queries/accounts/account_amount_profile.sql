SELECT acct,
       count(*) FILTER (sent) AS sent_count,
       count(*) FILTER (NOT sent) AS received_count,
       count(*) AS total_txn_count,
       coalesce(sum(amt) FILTER (sent), 0) AS total_sent_twd,
       coalesce(sum(amt) FILTER (NOT sent), 0) AS total_received_twd,
       if(sent_count > 0 AND received_count > 0, total_sent_twd / (total_received_twd + 1e-6), 0) AS in_out_ratio,
       coalesce(avg(amt) FILTER (sent), 0) AS avg_sent,
       coalesce(stddev_samp(amt) FILTER (sent), 0) AS std_sent,
       coalesce(max(amt) FILTER (sent), 0) AS max_sent,
       coalesce(min(amt) FILTER (sent), 0) AS min_sent,
       coalesce(avg(amt) FILTER (NOT sent), 0) AS avg_received,
       coalesce(stddev_samp(amt) FILTER (NOT sent), 0) AS std_received,
       coalesce(max(amt) FILTER (NOT sent), 0) AS max_received,
       coalesce(min(amt) FILTER (NOT sent), 0) AS min_received
FROM legs GROUP BY acct
