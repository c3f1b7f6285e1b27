WITH histories AS (
    SELECT from_acct, to_acct, txn_date, txn_time, amt AS txn_amt_twd,
           count(*) OVER earlier AS history_count,
           avg(amt) OVER earlier AS history_mean,
           stddev_samp(amt) OVER earlier AS history_std
    FROM tx WHERE from_acct IS NOT NULL AND amt IS NOT NULL
    WINDOW earlier AS (PARTITION BY from_acct ORDER BY txn_date RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY min(amt) OVER earlier < max(amt) OVER earlier
)
SELECT *, (txn_amt_twd - history_mean) / history_std AS z_score
FROM histories WHERE history_count >= 10 AND z_score > 3
