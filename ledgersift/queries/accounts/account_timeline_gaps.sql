WITH gaps AS (SELECT acct, ts - lag(ts) OVER (PARTITION BY acct ORDER BY ts) AS gap FROM legs)
SELECT acct,
       coalesce(avg(gap), span) AS avg_time_between_all_txns,
       coalesce(stddev_samp(gap), 0) AS std_time_between_all_txns,
       coalesce(median(gap), span) AS median_time_between_all_txns,
       count(*) FILTER (gap < 3600) AS burst_txn_count,
       burst_txn_count / (count(*) + 1e-6) AS burst_txn_ratio
FROM gaps, bounds GROUP BY acct, span
