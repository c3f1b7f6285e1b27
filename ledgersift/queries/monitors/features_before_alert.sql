SELECT a.acct, event_date,
       count(*) FILTER (sent) AS sent_count,
       count(*) FILTER (NOT sent) AS received_count,
       coalesce(sum(amt) FILTER (sent), 0) AS total_sent_twd,
       coalesce(sum(amt) FILTER (NOT sent), 0) AS total_received_twd,
       count(DISTINCT other) FILTER (NOT sent) AS in_degree,
       count(DISTINCT other) FILTER (sent) AS out_degree,
       count(DISTINCT (sent, txn_date)) FILTER (sent IS NOT NULL) - count(DISTINCT txn_date) AS pass_through_day_count,
       count(*) FILTER (txn_date >= event_date - 7) AS txn_count_prev_7d,
       max(txn_date) AS last_active_day
FROM (SELECT DISTINCT * FROM alerts WHERE acct IS NOT NULL) a
LEFT JOIN legs l ON l.acct = a.acct AND txn_date < event_date
GROUP BY a.acct, event_date
