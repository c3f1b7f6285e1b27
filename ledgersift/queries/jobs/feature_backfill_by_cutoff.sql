WITH days AS (SELECT unnest(generate_series(min(txn_date), max(txn_date)))::INT AS cutoff_day FROM transfers)
SELECT cutoff_day, acct,
       count(*) FILTER (sent) AS sent_count,
       count(*) FILTER (NOT sent) AS received_count,
       coalesce(sum(amt) FILTER (sent), 0) AS total_sent_twd,
       coalesce(sum(amt) FILTER (NOT sent), 0) AS total_received_twd,
       count(DISTINCT other) FILTER (NOT sent) AS in_degree,
       count(DISTINCT other) FILTER (sent) AS out_degree,
       count(DISTINCT (sent, txn_date)) - count(DISTINCT txn_date) AS pass_through_day_count,
       count(*) FILTER (sent AND txn_date > cutoff_day - 7) AS sent_count_last_7d,
       count(*) FILTER (sent AND txn_date > cutoff_day - 30) AS sent_count_last_30d,
       EXISTS (FROM alerts a WHERE a.acct = legs.acct AND event_date - cutoff_day BETWEEN 1 AND 31)::INT AS is_alert
FROM days JOIN legs ON txn_date <= cutoff_day
WHERE cutoff_day % 30 = 0 GROUP BY cutoff_day, acct
