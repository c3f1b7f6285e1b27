SELECT acct, txn_date,
       max(if(event_date = txn_date, 1, 0)) AS is_alert,
       min(event_date) FILTER (event_date > txn_date) - txn_date AS days_to_next_alert,
       if(days_to_next_alert <= 31, 1, 0) AS alert_within_31d,
       count(DISTINCT event_date) FILTER (event_date < txn_date) AS prior_alert_days
FROM legs LEFT JOIN alerts USING (acct) GROUP BY acct, txn_date
