SELECT DISTINCT f.*,
       txn_amt * rate AS txn_amt_twd,
       86400 * txn_date::BIGINT + epoch(txn_time::TIME)::INT AS txn_timestamp,
       load_date - txn_date AS days_late
FROM transfer_feed f LEFT JOIN fx_rates r ON r.currency_type = f.currency_type
