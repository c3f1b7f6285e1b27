WITH eligible AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_id FROM tx WHERE from_acct <> to_acct AND txn_amt > 0
)
SELECT s.from_acct AS acct, r.from_acct AS sender, s.to_acct AS recipient, currency_type, txn_amt,
       r.ts AS receive_time, s.ts AS send_time
FROM eligible s JOIN eligible r USING (currency_type, txn_amt)
WHERE r.to_acct = s.from_acct AND s.ts - r.ts BETWEEN 1 AND 86399
QUALIFY row_number() OVER (PARTITION BY s.row_id ORDER BY r.ts DESC, r.from_acct) = 1
