-- New Taiwan dollars per unit of each currency.
WITH default_rates(currency_type, rate) AS (
    VALUES ('TWD', 1.0), ('USD', 32.42), ('JPY', 0.20), ('AUD', 21.55), ('CNY', 4.46), ('EUR', 34.71),
           ('SEK', 2.91), ('GBP', 41.23), ('HKD', 4.15), ('THB', 0.94), ('CAD', 23.51), ('NZD', 20.15),
           ('CHF', 35.60), ('SGD', 24.08), ('ZAR', 1.78), ('MXN', 1.85)
)
SELECT from_acct, to_acct, txn_date, txn_time, currency_type, txn_amt,
       txn_amt * rate::DOUBLE AS txn_amt_twd
FROM transfers LEFT JOIN default_rates USING (currency_type)
