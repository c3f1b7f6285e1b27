SELECT acct,
       count(*) FILTER (sent AND amt % 1000 = 0) AS round_amount_count,
       round_amount_count / (count(*) FILTER (sent) + 1e-6) AS round_amount_ratio
FROM legs GROUP BY acct
