WITH measured AS (
    SELECT a.acct, is_alert, hides,
           count(DISTINCT txn_date) FILTER (sent) + count(DISTINCT txn_date) FILTER (NOT sent)
               - count(DISTINCT txn_date) AS pass_through_day_count,
           (coalesce(avg(amt) FILTER (sent), 0) + coalesce(avg(amt) FILTER (NOT sent), 0)) / 2 AS avg_txn_amount,
           coalesce(sum(amt) FILTER (sent), 0) AS total_sent_twd,
           coalesce(sum(amt) FILTER (NOT sent), 0) AS total_received_twd,
           if(count(DISTINCT sent) = 2, total_sent_twd / (total_received_twd + 1e-6), 0) AS in_out_ratio,
           count(DISTINCT other) FILTER (NOT sent) AS in_degree,
           count(DISTINCT other) FILTER (sent) AS out_degree,
           count(*) FILTER (sent) AS sent_count,
           count(*) FILTER (NOT sent) AS received_count
    FROM (SELECT acct, is_alert, unnest([false, true]) AS hides FROM accounts) a
    LEFT JOIN (SELECT acct, min(event_date) AS first_day FROM alerts GROUP BY acct) f USING (acct)
    LEFT JOIN legs l ON l.acct = a.acct AND (hides AND txn_date > first_day) IS NOT TRUE
    GROUP BY a.acct, is_alert, hides
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY feature, hides ORDER BY value)
              + (count(*) OVER (PARTITION BY feature, hides, value) - 1) / 2 AS place
    FROM (UNPIVOT measured ON COLUMNS(* EXCLUDE (acct, is_alert, hides)) INTO NAME feature VALUE value)
),
quality AS (
    SELECT feature, hides, avg(value) FILTER (is_alert = 1) AS mean,
           (avg(place) FILTER (is_alert = 1) - (sum(is_alert) + 1) / 2) / nullif(sum(1 - is_alert), 0) AS auc
    FROM ranked GROUP BY feature, hides
)
SELECT names.feature, w.mean AS mean_alerted_all, h.mean AS mean_alerted_hidden,
       w.auc AS auc_all, h.auc AS auc_hidden, abs(w.auc - 0.5) - abs(h.auc - 0.5) AS separation_drop
FROM unnest([
    'sent_count', 'received_count', 'total_sent_twd', 'total_received_twd', 'avg_txn_amount',
    'in_out_ratio', 'in_degree', 'out_degree', 'pass_through_day_count'
]) names(feature)
LEFT JOIN quality w ON w.feature = names.feature AND NOT w.hides
LEFT JOIN quality h ON h.feature = names.feature AND h.hides
