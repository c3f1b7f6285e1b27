WITH days AS (SELECT DISTINCT acct, txn_date FROM legs),
usage AS (
    SELECT currency_type, count(*) AS total
    FROM days d JOIN legs l USING (acct)
    WHERE l.txn_date <= d.txn_date AND currency_type IS NOT NULL
    GROUP BY currency_type
)
SELECT count(*) AS row_count,
       (SELECT 24 + 3 * count(DISTINCT currency_type) FROM transfers) AS feature_count,
       count(event_date) AS alert_days,
       count(event_date) / nullif(count(*), 0) AS alert_rate,
       (SELECT coalesce(list(currency_type ORDER BY total DESC, currency_type), []) FROM usage) AS currencies,
       (SELECT coalesce(list(total ORDER BY total DESC), []) FROM usage) AS usage_totals
FROM days d LEFT JOIN (SELECT DISTINCT * FROM alerts) a ON a.acct = d.acct AND event_date = txn_date
