SELECT txn_date, count(*) AS account_count, count(reported) AS alerted_accounts
FROM (SELECT DISTINCT acct, txn_date FROM legs)
LEFT JOIN (SELECT DISTINCT acct, event_date AS txn_date, 1 AS reported FROM alerts) USING (acct, txn_date)
GROUP BY txn_date
