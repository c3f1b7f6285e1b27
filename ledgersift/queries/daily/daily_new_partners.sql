WITH so_far AS (
    SELECT acct, d.txn_date,
           count(DISTINCT other) FILTER (sent) AS recipients,
           count(DISTINCT other) FILTER (NOT sent) AS senders
    FROM (SELECT DISTINCT acct, txn_date FROM legs) d JOIN legs l USING (acct)
    WHERE l.txn_date <= d.txn_date GROUP BY ALL
)
SELECT acct, txn_date,
       recipients - lag(recipients, 1, 0) OVER by_day AS new_recipients,
       senders - lag(senders, 1, 0) OVER by_day AS new_senders,
       recipients AS distinct_recipients_so_far,
       senders AS distinct_senders_so_far
FROM so_far WINDOW by_day AS (PARTITION BY acct ORDER BY txn_date)
