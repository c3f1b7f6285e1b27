SELECT txn_date,
       count(*) AS row_count,
       count(*) FILTER (from_acct IS NULL OR to_acct IS NULL) AS null_account_rows,
       count(*) - count(txn_amt) AS null_amount_rows,
       count(*) - count(rate) AS unrated_rows,
       count(*) - count(*) FILTER (is_self_txn IN ('Y', 'N', 'UNK')) AS odd_flag_rows,
       count(*) FILTER (channel_type = 'UNK') AS unknown_channel_rows,
       count(*) FILTER (from_acct = to_acct) AS self_loop_rows,
       count(*) - count(DISTINCT (
           from_acct, to_acct, is_self_txn, txn_amt, txn_time, currency_type, channel_type
       )) AS repeated_rows
FROM transfers LEFT JOIN fx_rates USING (currency_type)
GROUP BY txn_date
