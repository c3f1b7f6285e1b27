SELECT acct, txn_date,
       coalesce(sum(amt) FILTER (sent), 0) AS daily_sent_sum,
       coalesce(avg(amt) FILTER (sent), 0) AS daily_sent_mean,
       count(amt) FILTER (sent) AS daily_sent_count,
       coalesce(stddev_samp(amt) FILTER (sent), 0) AS daily_sent_std,
       count(DISTINCT other) FILTER (sent) AS daily_unique_recipients,
       coalesce(avg(self_code) FILTER (sent), 0) AS daily_self_txn_ratio,
       coalesce(avg(channel) FILTER (sent), 0) AS daily_channel_mean,
       coalesce(sum(amt) FILTER (NOT sent), 0) AS daily_received_sum,
       coalesce(avg(amt) FILTER (NOT sent), 0) AS daily_received_mean,
       count(amt) FILTER (NOT sent) AS daily_received_count,
       coalesce(stddev_samp(amt) FILTER (NOT sent), 0) AS daily_received_std,
       count(DISTINCT other) FILTER (NOT sent) AS daily_unique_senders,
       (daily_sent_count > 0 AND daily_received_count > 0)::INT AS is_pass_through_day,
       count(amt) AS daily_total_txn_count,
       daily_received_sum - daily_sent_sum AS daily_net_flow,
       count(DISTINCT (sent, currency_type)) FILTER (currency_type IS NOT NULL) AS daily_currency_diversity
FROM legs GROUP BY acct, txn_date
