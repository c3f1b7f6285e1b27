WITH RECURSIVE reach(acct, member) AS (
    SELECT acct, acct FROM accounts
    UNION
    SELECT r.acct, l.other FROM reach r JOIN legs l ON l.acct = r.member WHERE self_code = 1 AND other IS NOT NULL
),
owners AS (
    SELECT acct, min(member) AS owner_id, count(*) AS group_size, max(member IN (FROM alerted))::INT AS is_alert
    FROM reach GROUP BY acct
),
pooled AS (
    SELECT own.owner_id, far.owner_id AS other, sent, txn_date, amt
    FROM legs l JOIN owners own USING (acct) LEFT JOIN owners far ON far.acct = l.other
    WHERE own.owner_id IS DISTINCT FROM far.owner_id
)
SELECT owner_id, group_size,
       count(DISTINCT txn_date) FILTER (sent) + count(DISTINCT txn_date) FILTER (NOT sent)
           - count(DISTINCT txn_date) AS pass_through_day_count,
       (coalesce(avg(amt) FILTER (sent), 0) + coalesce(avg(amt) FILTER (NOT sent), 0)) / 2 AS avg_txn_amount,
       coalesce(sum(amt) FILTER (sent), 0) AS total_sent_twd,
       coalesce(sum(amt) FILTER (NOT sent), 0) AS total_received_twd,
       if(count(DISTINCT sent) = 2, total_sent_twd / (total_received_twd + 1e-6), 0) AS in_out_ratio,
       count(DISTINCT other) FILTER (NOT sent) AS in_degree,
       count(DISTINCT other) FILTER (sent) AS out_degree,
       count(*) FILTER (sent) AS sent_count,
       count(*) FILTER (NOT sent) AS received_count,
       is_alert
FROM (FROM owners WHERE acct = owner_id) LEFT JOIN pooled USING (owner_id)
GROUP BY owner_id, group_size, is_alert
