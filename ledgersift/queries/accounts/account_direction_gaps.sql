WITH gaps AS (SELECT acct, sent, ts - lag(ts) OVER (PARTITION BY acct, sent ORDER BY ts) AS gap FROM legs),
sides AS (
    SELECT acct, sent, coalesce(avg(gap), span) AS mean, stddev_samp(gap) AS std, coalesce(min(gap), span) AS low
    FROM gaps, bounds GROUP BY acct, sent, span
)
SELECT acct,
       coalesce(s.mean, 0) AS avg_time_between_sent,
       coalesce(s.std, 0) AS std_time_between_sent,
       coalesce(s.low, 0) AS min_time_between_sent,
       coalesce(r.mean, 0) AS avg_time_between_received,
       coalesce(r.std, 0) AS std_time_between_received,
       coalesce(r.low, 0) AS min_time_between_received
FROM (FROM sides WHERE sent) s FULL JOIN (FROM sides WHERE NOT sent) r USING (acct)
