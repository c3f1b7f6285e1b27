SELECT transfers.*, txn_date > cutoff - 7 AS in_last_7d
FROM transfers, bounds WHERE txn_date > cutoff - 30
