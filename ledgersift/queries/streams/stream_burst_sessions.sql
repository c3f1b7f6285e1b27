WITH starts AS (
    SELECT acct, ts AS start_time FROM legs
    QUALIFY coalesce(ts - lag(ts) OVER (PARTITION BY acct ORDER BY ts), 3600) >= 3600
)
SELECT l.acct, start_time, max(ts) AS end_time,
       count(*) FILTER (sent) AS sent_count,
       count(*) FILTER (NOT sent) AS received_count,
       coalesce(sum(amt) FILTER (sent), 0) AS sent_twd,
       coalesce(sum(amt) FILTER (NOT sent), 0) AS received_twd
FROM legs l ASOF JOIN starts s ON s.acct = l.acct AND ts >= start_time
GROUP BY l.acct, start_time HAVING count(*) >= 2
