WITH setting AS (SELECT cutoff - 31 AS day FROM bounds),
known AS (SELECT transfers.* FROM transfers, setting WHERE txn_date <= day),
ledger AS (
    SELECT count(*) AS transfer_count, count(DISTINCT currency_type) AS currency_count, min(txn_date) AS first_txn_day
    FROM known
),
reports AS (
    SELECT count(*) AS alert_count, count(DISTINCT acct) AS alerted_account_count,
           min(event_date) AS first_alert_day, max(event_date) AS last_alert_day
    FROM alerts
)
SELECT transfer_count,
       (SELECT count(DISTINCT acct) FROM legs WHERE txn_date <= day) AS account_count,
       currency_count, first_txn_day, day AS cutoff_day,
       86400 * if(day = first_txn_day, 365, day - first_txn_day)::BIGINT AS span_seconds,
       reports.*
FROM setting, ledger, reports
