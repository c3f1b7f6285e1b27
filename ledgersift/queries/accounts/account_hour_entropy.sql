WITH shares AS (
    SELECT acct, sent, count(*) / sum(count(*)) OVER (PARTITION BY acct, sent) AS p
    FROM legs GROUP BY acct, sent, clock // 3600
)
SELECT acct,
       coalesce(-sum(p * log2(p + 1e-10)) FILTER (sent), 0) AS hour_entropy_sent,
       coalesce(-sum(p * log2(p + 1e-10)) FILTER (NOT sent), 0) AS hour_entropy_received,
       (hour_entropy_sent + hour_entropy_received) / 2 AS hour_entropy_avg
FROM shares GROUP BY acct
