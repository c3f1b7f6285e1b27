SELECT acct, if(sent, 'sent', 'received') AS direction, other AS counterparty,
       ts AS txn_timestamp, currency_type, amt AS txn_amt_twd
FROM legs
