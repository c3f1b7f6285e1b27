WITH panel AS (
    SELECT acct, txn_date,
           coalesce(sum(amt) FILTER (sent), 0) AS paid,
           coalesce(sum(amt) FILTER (NOT sent), 0) AS got,
           count(amt) FILTER (sent) AS sends,
           count(amt) FILTER (NOT sent) AS receipts,
           bool_or(from_feed) AS any_feed,
           bool_and(from_feed) AS only_feed
    FROM merged_legs GROUP BY acct, txn_date
)
SELECT acct, txn_date,
       sum(paid) OVER by_day AS total_sent_so_far,
       sum(got) OVER by_day AS total_received_so_far,
       (sum(sends) OVER by_day)::BIGINT AS sent_count_so_far,
       (sum(receipts) OVER by_day)::BIGINT AS received_count_so_far,
       lag(paid, 1, 0) OVER by_day AS daily_sent_sum_lag1,
       if(only_feed, 'inserted', 'restated') AS merge_action
FROM panel WINDOW by_day AS (PARTITION BY acct ORDER BY txn_date)
QUALIFY txn_date >= min(if(any_feed, txn_date, NULL)) OVER (PARTITION BY acct)
