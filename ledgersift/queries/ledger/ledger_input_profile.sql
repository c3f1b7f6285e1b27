SELECT (SELECT count(*) FROM transfers) AS transfer_count,
       (SELECT count(*) FROM accounts) AS account_count,
       (SELECT count(DISTINCT currency_type) FROM transfers) AS currency_count,
       (SELECT min(txn_date) FROM transfers) AS first_txn_day,
       (SELECT cutoff FROM bounds) AS cutoff_day,
       (SELECT span FROM bounds) AS span_seconds,
       count(*) AS alert_count,
       count(DISTINCT acct) AS alerted_account_count,
       min(event_date) AS first_alert_day,
       max(event_date) AS last_alert_day
FROM alerts
