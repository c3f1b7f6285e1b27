SELECT currency_type, count(*) AS usage_total, rank() OVER (ORDER BY count(*) DESC)::INT AS usage_rank
FROM (SELECT DISTINCT acct, txn_date FROM legs) d JOIN legs l USING (acct)
WHERE l.txn_date <= d.txn_date AND currency_type IS NOT NULL
GROUP BY currency_type
