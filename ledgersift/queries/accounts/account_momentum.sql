WITH sending AS (
    SELECT acct, cutoff,
           count(*) FILTER (sent) AS s,
           count(*) FILTER (sent AND txn_date > cutoff - 7) AS s7,
           count(*) FILTER (sent AND txn_date > cutoff - 30) AS s30,
           count(DISTINCT other) FILTER (sent) AS recipients,
           count(DISTINCT other) FILTER (sent AND txn_date > cutoff - 7) AS recipients7
    FROM legs, bounds GROUP BY acct, cutoff
)
SELECT acct,
       if(cutoff = 7, 0, s7 / ((s - s7) / (cutoff - 7) + 1e-6)) AS activity_spike_7d,
       (s7 / 7) / ((s30 - s7) / 23 + 1e-6) AS activity_acceleration_30d_vs_7d,
       recipients7 / (recipients + 1e-6) AS network_expansion_7d
FROM sending
