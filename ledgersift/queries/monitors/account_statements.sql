SELECT acct, if(sent, 'sent', 'received') AS direction, other AS counterparty, ts AS txn_timestamp, signed_cents,
       coalesce(sum(signed_cents) OVER (PARTITION BY acct ORDER BY ts), 0)::BIGINT AS net_cents_so_far
FROM (SELECT *, if(sent, -1, 1) * floor(amt * 100 + 0.5)::BIGINT AS signed_cents FROM legs)
