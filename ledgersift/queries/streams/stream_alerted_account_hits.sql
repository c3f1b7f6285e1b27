WITH sides AS (
    SELECT 'sent' AS direction, from_acct AS acct, to_acct AS counterparty, * FROM transfer_feed
    UNION ALL
    SELECT 'received', to_acct, from_acct, * FROM transfer_feed
)
SELECT msg_id, direction, acct, counterparty, txn_date, txn_amt * rate AS txn_amt_twd,
       max(event_date) AS last_alert_day
FROM sides JOIN alerts USING (acct) LEFT JOIN fx_rates USING (currency_type)
WHERE event_date <= txn_date GROUP BY ALL
