WITH panel AS (
    SELECT acct, txn_date,
           coalesce(sum(amt) FILTER (sent), 0) AS paid,
           coalesce(sum(amt) FILTER (NOT sent), 0) AS got,
           count(amt) FILTER (sent) AS sends,
           count(amt) FILTER (NOT sent) AS receipts,
           (sends > 0 AND receipts > 0)::INT AS passes,
           count(DISTINCT other) FILTER (sent) AS recipients,
           count(DISTINCT other) FILTER (NOT sent) AS senders,
           count(DISTINCT (sent, currency_type)) FILTER (currency_type IS NOT NULL) AS spread
    FROM legs GROUP BY acct, txn_date
),
uses AS (
    SELECT acct, p.txn_date, currency_type, count(currency_type) AS n
    FROM panel p JOIN legs l USING (acct) WHERE l.txn_date <= p.txn_date
    GROUP BY acct, p.txn_date, currency_type
),
mix AS (
    SELECT acct, txn_date, count(currency_type) AS diversity, max(n) / (sum(n) + 1e-6) AS dominance
    FROM uses GROUP BY acct, txn_date
)
SELECT acct, txn_date,
       sum(paid) OVER by_day AS total_sent_so_far,
       sum(got) OVER by_day AS total_received_so_far,
       (sum(sends) OVER by_day)::BIGINT AS sent_count_so_far,
       (sum(receipts) OVER by_day)::BIGINT AS received_count_so_far,
       (sum(passes) OVER by_day)::BIGINT AS pass_through_days_so_far,
       sum(passes) OVER by_day / row_number() OVER by_day AS pass_through_ratio_so_far,
       sum(paid) OVER by_day / (sum(got) OVER by_day + 1e-6) AS in_out_ratio_so_far,
       sum(paid + got) OVER by_day / (sum(sends + receipts) OVER by_day + 1e-6) AS avg_txn_amount_so_far,
       (sum(recipients) OVER by_day)::BIGINT AS unique_recipients_so_far,
       (sum(senders) OVER by_day)::BIGINT AS unique_senders_so_far,
       (sum(recipients + senders) OVER by_day)::BIGINT AS network_degree_so_far,
       diversity AS currency_diversity_so_far,
       dominance AS dominant_currency_ratio,
       lag(paid, 1, 0) OVER by_day AS daily_sent_sum_lag1,
       lag(got, 1, 0) OVER by_day AS daily_received_sum_lag1,
       lag(sends, 1, 0) OVER by_day AS daily_sent_count_lag1,
       lag(receipts, 1, 0) OVER by_day AS daily_received_count_lag1,
       lag(passes, 1, 0) OVER by_day AS is_pass_through_day_lag1,
       lag(spread, 1, 0) OVER by_day AS daily_currency_diversity_lag1,
       coalesce(avg(paid) OVER previous3, 0) AS avg_sent_3d,
       coalesce(avg(got) OVER previous3, 0) AS avg_received_3d,
       coalesce(avg(paid) OVER previous7, 0) AS avg_sent_7d,
       coalesce(avg(got) OVER previous7, 0) AS avg_received_7d,
       coalesce(avg(spread) OVER previous7, 0) AS currency_diversity_7d,
       coalesce(is_alert, 0) AS is_alert
FROM panel
JOIN mix USING (acct, txn_date)
LEFT JOIN (SELECT DISTINCT acct, event_date AS txn_date, 1 AS is_alert FROM alerts) USING (acct, txn_date)
WINDOW by_day AS (PARTITION BY acct ORDER BY txn_date),
       previous3 AS (by_day ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
       previous7 AS (by_day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
