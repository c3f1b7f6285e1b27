WITH periods AS (
    SELECT acct, (cutoff - txn_date) // 30 AS periods_ago,
           count(*) FILTER (sent) AS sent_count,
           count(*) FILTER (NOT sent) AS received_count,
           count(DISTINCT other) FILTER (NOT sent) AS in_degree,
           count(DISTINCT other) FILTER (sent) AS out_degree,
           count(DISTINCT (sent, txn_date)) - count(DISTINCT txn_date) AS pass_through_day_count
    FROM legs, bounds GROUP BY ALL
),
observed AS (UNPIVOT periods ON COLUMNS(* EXCLUDE (acct, periods_ago)) INTO NAME feature VALUE x),
names(feature) AS (
    VALUES ('sent_count'), ('received_count'), ('in_degree'), ('out_degree'), ('pass_through_day_count')
),
bins(low, high) AS (
    VALUES (0, 0), (1, 1), (2, 3), (4, 7), (8, 15), (16, 31), (32, 63), (64, 127), (128, NULL)
),
shares AS (
    SELECT n.feature,
           count(*) FILTER (periods_ago = 1) AS earlier,
           count(*) FILTER (periods_ago = 0) AS later,
           (earlier + 1) / sum(earlier + 1) OVER (PARTITION BY n.feature) AS p,
           (later + 1) / sum(later + 1) OVER (PARTITION BY n.feature) AS q
    FROM names n JOIN bins ON true
    LEFT JOIN observed o ON o.feature = n.feature AND x BETWEEN low AND coalesce(high, x)
    GROUP BY n.feature, low
)
SELECT feature, sum(earlier)::BIGINT AS previous_accounts, sum(later)::BIGINT AS current_accounts,
       sum((q - p) * ln(q / p)) AS stability_index
FROM shares GROUP BY feature
