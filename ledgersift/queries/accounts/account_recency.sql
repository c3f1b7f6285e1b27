SELECT acct,
       count(*) FILTER (sent AND age < 7) AS sent_count_last_7d,
       count(*) FILTER (NOT sent AND age < 7) AS received_count_last_7d,
       coalesce(sum(amt) FILTER (sent AND age < 7), 0) AS total_sent_twd_last_7d,
       coalesce(sum(amt) FILTER (NOT sent AND age < 7), 0) AS total_received_twd_last_7d,
       count(DISTINCT other) FILTER (sent AND age < 7) AS unique_recipients_last_7d,
       count(DISTINCT other) FILTER (NOT sent AND age < 7) AS unique_senders_last_7d,
       sent_count_last_7d / (count(*) FILTER (sent) + 1e-6) AS recent_sent_count_ratio_7d,
       total_sent_twd_last_7d / (coalesce(sum(amt) FILTER (sent), 0) + 1e-6) AS recent_sent_value_ratio_7d,
       count(*) FILTER (sent AND age < 30) AS sent_count_last_30d,
       count(*) FILTER (NOT sent AND age < 30) AS received_count_last_30d,
       coalesce(sum(amt) FILTER (sent AND age < 30), 0) AS total_sent_twd_last_30d,
       coalesce(sum(amt) FILTER (NOT sent AND age < 30), 0) AS total_received_twd_last_30d,
       sent_count_last_30d / (count(*) FILTER (sent) + 1e-6) AS recent_sent_count_ratio_30d,
       total_sent_twd_last_30d / (coalesce(sum(amt) FILTER (sent), 0) + 1e-6) AS recent_sent_value_ratio_30d
FROM (SELECT *, cutoff - txn_date AS age FROM legs, bounds) GROUP BY acct
