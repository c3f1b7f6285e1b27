SELECT acct, in_degree, out_degree,
       sent_count / (out_degree + 1e-6) AS txn_per_partner,
       received_count / (in_degree + 1e-6) AS received_per_sender
FROM accounts
