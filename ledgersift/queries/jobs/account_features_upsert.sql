SELECT acct,
       count(DISTINCT (sent, txn_date)) - count(DISTINCT txn_date) AS pass_through_day_count,
       (coalesce(avg(amt) FILTER (sent), 0) + coalesce(avg(amt) FILTER (NOT sent), 0)) / 2 AS avg_txn_amount,
       coalesce(sum(amt) FILTER (sent), 0) AS total_sent_twd,
       coalesce(sum(amt) FILTER (NOT sent), 0) AS total_received_twd,
       if(count(DISTINCT sent) = 2, total_sent_twd / (total_received_twd + 1e-6), 0) AS in_out_ratio,
       count(DISTINCT other) FILTER (NOT sent) AS in_degree,
       count(DISTINCT other) FILTER (sent) AS out_degree,
       count(*) FILTER (sent) AS sent_count,
       count(*) FILTER (NOT sent) AS received_count,
       (acct IN (FROM alerted))::INT AS is_alert,
       CASE WHEN bool_and(from_feed) THEN 'inserted' WHEN bool_or(from_feed) THEN 'updated' ELSE 'unchanged' END
           AS merge_action
FROM merged_legs GROUP BY acct
