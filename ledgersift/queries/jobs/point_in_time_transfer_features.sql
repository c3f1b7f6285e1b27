WITH history AS (
    SELECT d.acct, d.txn_date,
           count(*) FILTER (sent) AS paid, count(*) FILTER (NOT sent) AS got,
           coalesce(sum(amt) FILTER (sent), 0) AS paid_twd, coalesce(sum(amt) FILTER (NOT sent), 0) AS got_twd,
           max(l.txn_date) AS last_day
    FROM (SELECT DISTINCT acct, txn_date FROM legs) d
    LEFT JOIN legs l ON l.acct = d.acct AND l.txn_date < d.txn_date
    GROUP BY d.acct, d.txn_date
)
SELECT from_acct, to_acct, t.txn_date, txn_time, amt AS txn_amt_twd,
       s.paid AS sender_sent_count, s.got AS sender_received_count,
       s.paid_twd AS sender_sent_twd, s.got_twd AS sender_received_twd, s.last_day AS sender_last_active_day,
       r.paid AS receiver_sent_count, r.got AS receiver_received_count,
       r.paid_twd AS receiver_sent_twd, r.got_twd AS receiver_received_twd, r.last_day AS receiver_last_active_day,
       if(from_acct IS NULL OR to_acct IS NULL, NULL, (
           SELECT count(*) FROM transfers e
           WHERE e.from_acct = t.from_acct AND e.to_acct = t.to_acct AND e.txn_date < t.txn_date
       )) AS pair_count,
       (EXISTS (
           FROM alerts a WHERE a.acct IN (t.from_acct, t.to_acct) AND event_date - t.txn_date BETWEEN 1 AND 31
       ))::INT AS is_alert
FROM tx t
LEFT JOIN history s ON s.acct = from_acct AND s.txn_date = t.txn_date
LEFT JOIN history r ON r.acct = to_acct AND r.txn_date = t.txn_date
