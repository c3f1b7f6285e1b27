SELECT acct, d.txn_date, currency_type,
       count(*) FILTER (sent) AS sent_so_far,
       count(*) FILTER (NOT sent) AS received_so_far,
       count(*) AS total_so_far
FROM (SELECT DISTINCT acct, txn_date FROM legs) d JOIN legs l USING (acct)
WHERE l.txn_date <= d.txn_date AND currency_type IS NOT NULL
GROUP BY ALL
