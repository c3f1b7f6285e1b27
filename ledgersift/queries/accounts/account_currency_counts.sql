SELECT acct, currency_type,
       count(*) FILTER (sent) AS sent_total,
       count(*) FILTER (NOT sent) AS received_total,
       count(*) AS both_total,
       count(*) FILTER (txn_date > cutoff - 7) AS both_last_7d
FROM legs, bounds WHERE currency_type IS NOT NULL GROUP BY acct, currency_type
