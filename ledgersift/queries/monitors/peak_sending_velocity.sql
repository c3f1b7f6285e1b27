WITH windows AS (
    SELECT acct, ts,
           count(*) OVER (PARTITION BY acct ORDER BY ts RANGE 3599 PRECEDING) AS in_hour,
           count(*) OVER (PARTITION BY acct ORDER BY ts RANGE 86399 PRECEDING) AS in_day
    FROM legs WHERE sent
)
SELECT acct,
       max(in_hour) AS peak_count_1h, first(ts ORDER BY in_hour DESC, ts) AS peak_end_1h,
       max(in_day) AS peak_count_24h, first(ts ORDER BY in_day DESC, ts) AS peak_end_24h
FROM windows GROUP BY acct
