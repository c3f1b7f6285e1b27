WITH reports AS (SELECT acct, event_date, count(*) AS alert_rows FROM alerts WHERE acct IS NOT NULL GROUP BY ALL)
SELECT acct, event_date, alert_rows,
       CASE WHEN acct NOT IN (SELECT acct FROM legs) THEN 'unknown_account'
            WHEN event_date > cutoff THEN 'after_ledger'
            WHEN NOT EXISTS (FROM legs l WHERE l.acct = r.acct AND txn_date = event_date) THEN 'idle_day'
            ELSE 'labelled' END AS coverage,
       (SELECT max(txn_date) FROM legs l WHERE l.acct = r.acct AND txn_date <= event_date) AS last_active_day,
       (SELECT min(txn_date) FROM legs l WHERE l.acct = r.acct AND txn_date > event_date) AS next_active_day
FROM reports r, bounds
