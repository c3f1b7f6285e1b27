WITH uses AS (
    SELECT acct, currency_type, count(currency_type) AS n, max(txn_date) AS last_day
    FROM legs GROUP BY acct, currency_type
)
SELECT acct,
       count(currency_type) AS currency_diversity,
       max(n) / (sum(n) + 1e-6) AS dominant_currency_ratio,
       count(currency_type) FILTER (last_day > cutoff - 7) AS currency_diversity_last_7d,
       if(cutoff = 0, 0, currency_diversity_last_7d - currency_diversity * 7 / cutoff) AS currency_diversity_change
FROM uses, bounds GROUP BY acct, cutoff
