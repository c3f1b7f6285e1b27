WITH observed AS (
    SELECT coalesce(list(DISTINCT currency_type ORDER BY currency_type), []) AS codes
    FROM transfers WHERE currency_type IS NOT NULL
)
SELECT from_acct, to_acct, txn_date, txn_time, currency_type,
       [if(code = currency_type, 1, 0) FOR code IN codes] AS currency_flags
FROM transfers, observed
