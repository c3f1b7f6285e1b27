WITH aged AS (
    SELECT acct, d.txn_date, d.txn_date - l.txn_date AS age, sent, amt, other
    FROM (SELECT DISTINCT acct, txn_date FROM legs) d JOIN legs l USING (acct)
)
SELECT acct, txn_date,
       count(*) FILTER (sent AND age < 7) AS sent_count_last_7d,
       count(*) FILTER (NOT sent AND age < 7) AS received_count_last_7d,
       coalesce(sum(amt) FILTER (sent AND age < 7), 0) AS total_sent_twd_last_7d,
       coalesce(sum(amt) FILTER (NOT sent AND age < 7), 0) AS total_received_twd_last_7d,
       count(DISTINCT other) FILTER (sent AND age < 7) AS unique_recipients_last_7d,
       count(DISTINCT other) FILTER (NOT sent AND age < 7) AS unique_senders_last_7d,
       count(*) FILTER (sent) AS sent_count_last_30d,
       count(*) FILTER (NOT sent) AS received_count_last_30d,
       coalesce(sum(amt) FILTER (sent), 0) AS total_sent_twd_last_30d,
       coalesce(sum(amt) FILTER (NOT sent), 0) AS total_received_twd_last_30d
FROM aged WHERE age BETWEEN 0 AND 29 GROUP BY acct, txn_date
