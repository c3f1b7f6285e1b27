SELECT a.acct,
       count(*) FILTER (NOT sent) AS sender_count,
       count(*) FILTER (sent) AS recipient_count,
       coalesce(avg(b.pass_through_day_count) FILTER (NOT sent), 0) AS senders_pass_through_day_count,
       coalesce(avg(b.avg_txn_amount) FILTER (NOT sent), 0) AS senders_avg_txn_amount,
       coalesce(avg(b.total_sent_twd) FILTER (NOT sent), 0) AS senders_total_sent_twd,
       coalesce(avg(b.total_received_twd) FILTER (NOT sent), 0) AS senders_total_received_twd,
       coalesce(avg(b.in_out_ratio) FILTER (NOT sent), 0) AS senders_in_out_ratio,
       coalesce(avg(b.in_degree) FILTER (NOT sent), 0) AS senders_in_degree,
       coalesce(avg(b.out_degree) FILTER (NOT sent), 0) AS senders_out_degree,
       coalesce(avg(b.sent_count) FILTER (NOT sent), 0) AS senders_sent_count,
       coalesce(avg(b.received_count) FILTER (NOT sent), 0) AS senders_received_count,
       coalesce(avg(b.pass_through_day_count) FILTER (sent), 0) AS recipients_pass_through_day_count,
       coalesce(avg(b.avg_txn_amount) FILTER (sent), 0) AS recipients_avg_txn_amount,
       coalesce(avg(b.total_sent_twd) FILTER (sent), 0) AS recipients_total_sent_twd,
       coalesce(avg(b.total_received_twd) FILTER (sent), 0) AS recipients_total_received_twd,
       coalesce(avg(b.in_out_ratio) FILTER (sent), 0) AS recipients_in_out_ratio,
       coalesce(avg(b.in_degree) FILTER (sent), 0) AS recipients_in_degree,
       coalesce(avg(b.out_degree) FILTER (sent), 0) AS recipients_out_degree,
       coalesce(avg(b.sent_count) FILTER (sent), 0) AS recipients_sent_count,
       coalesce(avg(b.received_count) FILTER (sent), 0) AS recipients_received_count,
       a.is_alert
FROM accounts a
LEFT JOIN (SELECT DISTINCT acct, other, sent FROM legs WHERE acct <> other) partners ON partners.acct = a.acct
LEFT JOIN basic b ON b.acct = other
GROUP BY a.acct, a.is_alert
