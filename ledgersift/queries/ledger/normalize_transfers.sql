SELECT from_acct, to_acct, txn_date, currency_type,
       self_code AS is_self_txn_enc,
       amt AS txn_amt_twd,
       clock AS txn_time_seconds,
       clock // 3600 AS txn_hour,
       ts AS txn_timestamp,
       channel AS channel_type,
       txn_time BETWEEN '01:00:00' AND '05:59:59' AS is_night_txn,
       coalesce(amt % 1000 = 0, false) AS is_round_amount,
       (txn_date % 7 + 7) % 7 AS day_of_week,
       ((txn_date % 7 + 7) % 7 IN (5, 6))::INT AS is_weekend
FROM tx
