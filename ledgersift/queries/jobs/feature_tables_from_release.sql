WITH labelling AS (
    SELECT acct FROM alerts, bounds
    WHERE acct IS NOT NULL
      AND (event_date BETWEEN cutoff + 1 AND cutoff + 31 OR NOT EXISTS (FROM alerts WHERE event_date > cutoff))
)
SELECT acct,
       (acct IN (FROM alerted))::BIGINT AS basic_is_alert,
       (count(is_alert) > 0)::BIGINT AS daily_is_alert,
       (acct IN (FROM labelling))::BIGINT AS full_is_alert,
       count(*) FILTER (sent) AS basic_sent_count,
       count(amt) FILTER (sent) AS daily_sent_count,
       count(*) FILTER (sent) AS full_sent_count
FROM legs
LEFT JOIN (SELECT DISTINCT acct, event_date AS txn_date, 1 AS is_alert FROM alerts) USING (acct, txn_date)
GROUP BY acct
