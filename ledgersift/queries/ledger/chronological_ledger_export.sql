SELECT rank() OVER (ORDER BY txn_date, txn_time) AS ledger_position, * FROM transfers
