-- Views of the input tables that every query's plain SQL may use.
WITH tx AS (
    SELECT t.*,
           txn_amt * rate AS amt,
           epoch(txn_time::TIME)::INT AS clock,
           86400 * txn_date::BIGINT + epoch(txn_time::TIME)::INT AS ts,
           CASE channel_type WHEN 'UNK' THEN -1 ELSE channel_type::INT END AS channel,
           CASE is_self_txn WHEN 'Y' THEN 1 WHEN 'N' THEN 0 WHEN 'UNK' THEN -1 END AS self_code
    FROM transfers t LEFT JOIN fx_rates r ON r.currency_type = t.currency_type
),
legs AS (
    SELECT from_acct AS acct, to_acct AS other, true AS sent, * FROM tx WHERE from_acct IS NOT NULL
    UNION ALL
    SELECT to_acct, from_acct, false, * FROM tx WHERE to_acct IS NOT NULL
),
merged_legs AS (
    SELECT if(sent, from_acct, to_acct) AS acct, if(sent, to_acct, from_acct) AS other,
           sent, txn_date, txn_amt * rate AS amt, msg_id IS NOT NULL AS from_feed
    FROM (FROM transfers UNION ALL BY NAME SELECT DISTINCT * FROM transfer_feed)
    LEFT JOIN fx_rates USING (currency_type), (VALUES (true), (false)) sides(sent)
    WHERE if(sent, from_acct, to_acct) IS NOT NULL
),
links AS (SELECT DISTINCT from_acct, to_acct FROM transfers WHERE from_acct <> to_acct),
bounds AS (
    SELECT max(txn_date) AS cutoff,
           86400 * if(max(txn_date) = min(txn_date), 365, max(txn_date) - min(txn_date))::BIGINT AS span
    FROM transfers
),
alerted AS (SELECT DISTINCT acct FROM alerts WHERE acct IS NOT NULL),
accounts AS (
    SELECT acct,
           count(*) FILTER (sent) AS sent_count,
           count(*) FILTER (NOT sent) AS received_count,
           count(DISTINCT other) FILTER (NOT sent) AS in_degree,
           count(DISTINCT other) FILTER (sent) AS out_degree,
           count(DISTINCT (sent, txn_date)) - count(DISTINCT txn_date) AS pass_through_day_count,
           (acct IN (FROM alerted))::INT AS is_alert
    FROM legs GROUP BY acct
),
money AS (
    SELECT acct,
           sum(amt) FILTER (sent) AS paid, sum(amt) FILTER (NOT sent) AS got,
           avg(amt) FILTER (sent) AS mean_paid, avg(amt) FILTER (NOT sent) AS mean_got
    FROM legs GROUP BY acct
),
basic AS (
    SELECT acct, pass_through_day_count,
           (coalesce(mean_paid, 0) + coalesce(mean_got, 0)) / 2 AS avg_txn_amount,
           coalesce(paid, 0) AS total_sent_twd,
           coalesce(got, 0) AS total_received_twd,
           if(sent_count > 0 AND received_count > 0, total_sent_twd / (total_received_twd + 1e-6), 0) AS in_out_ratio,
           in_degree, out_degree, sent_count, received_count, is_alert
    FROM accounts JOIN money USING (acct)
)
