WITH setting AS (SELECT cutoff, EXISTS (FROM alerts WHERE event_date > cutoff) AS predicting FROM bounds),
labelling AS (
    SELECT acct FROM alerts, setting
    WHERE acct IS NOT NULL AND (NOT predicting OR event_date - cutoff BETWEEN 1 AND 31)
),
daily AS (
    SELECT acct,
           count(amt) FILTER (sent) AS sends,
           count(amt) FILTER (NOT sent) AS receipts,
           count(DISTINCT (txn_date, other)) FILTER (NOT sent AND other IS NOT NULL) AS senders,
           count(DISTINCT (txn_date, other)) FILTER (sent AND other IS NOT NULL) AS recipients,
           count(DISTINCT (sent, txn_date)) FILTER (amt IS NOT NULL)
               - count(DISTINCT txn_date) FILTER (amt IS NOT NULL) AS passes,
           coalesce(max(reported), 0) AS label
    FROM legs LEFT JOIN (SELECT DISTINCT acct, event_date AS txn_date, 1 AS reported FROM alerts) USING (acct, txn_date)
    GROUP BY acct
),
measures(place, measure) AS (
    VALUES (1, 'sent_count'), (2, 'received_count'), (3, 'total_sent_twd'), (4, 'total_received_twd'),
           (5, 'in_degree'), (6, 'out_degree'), (7, 'pass_through_day_count'), (8, 'is_alert')
),
cells AS (
    SELECT measure,
           [sent_count, received_count, total_sent_twd, total_received_twd,
            in_degree, out_degree, pass_through_day_count, is_alert][place] AS b,
           [sends, receipts, total_sent_twd, total_received_twd, senders, recipients, passes, label][place] AS d,
           if(measure = 'is_alert', (acct IN (FROM labelling))::INT, b) AS f
    FROM basic JOIN daily USING (acct), measures
)
SELECT measure, count(b) AS account_count,
       coalesce(sum(b), 0) AS basic_total, coalesce(sum(d), 0) AS daily_total, coalesce(sum(f), 0) AS full_total,
       count(*) FILTER (abs(d - b) > 1e-6 + 1e-9 * greatest(abs(d), abs(b))) AS daily_mismatches,
       count(*) FILTER (abs(f - b) > 1e-6 + 1e-9 * greatest(abs(f), abs(b))) AS full_mismatches
FROM measures LEFT JOIN cells USING (measure)
GROUP BY measure
