WITH firsts AS (
    SELECT acct, currency_type, min(ts) AS first_time FROM legs WHERE currency_type IS NOT NULL GROUP BY ALL
)
SELECT acct, n.currency_type, n.first_time, count(*) AS prior_currency_count
FROM firsts n JOIN firsts o USING (acct) WHERE o.first_time < n.first_time GROUP BY ALL
