WITH sides AS (
    SELECT acct, txn_date, sent, count(*) AS n, coalesce(sum(amt), 0) AS total FROM legs GROUP BY ALL
)
SELECT acct, txn_date, s.n AS sent_count, r.n AS received_count, s.total AS sent_twd, r.total AS received_twd
FROM sides s JOIN sides r USING (acct, txn_date) WHERE s.sent AND NOT r.sent
