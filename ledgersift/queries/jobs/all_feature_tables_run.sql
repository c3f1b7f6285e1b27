WITH setting AS (SELECT cutoff, EXISTS (FROM alerts WHERE event_date > cutoff) AS predicting FROM bounds),
labelling AS (SELECT acct FROM alerts, setting WHERE NOT predicting OR event_date - cutoff BETWEEN 1 AND 31),
listing(table_name, row_count, fixed, per_currency, positives) AS (
    SELECT 'basic', count(*), 9, 0, count(*) FILTER (is_alert = 1) FROM accounts
    UNION ALL
    SELECT 'daily', count(*), 24, 3, count(a.acct)
    FROM (SELECT DISTINCT acct, txn_date FROM legs) d
    LEFT JOIN (SELECT DISTINCT * FROM alerts) a ON a.acct = d.acct AND event_date = txn_date
    UNION ALL
    SELECT 'full', count(*), 78, 4, count(*) FILTER (acct IN (FROM labelling)) FROM accounts
)
SELECT table_name, row_count,
       fixed + per_currency * (SELECT count(DISTINCT currency_type) FROM transfers) AS feature_count,
       positives,
       positives / nullif(row_count, 0) AS positive_rate
FROM listing
