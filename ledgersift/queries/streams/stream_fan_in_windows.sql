SELECT to_acct AS acct, (txn_date + age)::INT AS window_end_day,
       count(DISTINCT from_acct) AS sender_count,
       count(*) AS received_count,
       coalesce(sum(amt), 0) AS received_twd
FROM tx, range(7) ages(age) WHERE from_acct <> to_acct
GROUP BY ALL HAVING sender_count >= 10
