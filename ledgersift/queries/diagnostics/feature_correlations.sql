WITH names(feature) AS (
    VALUES ('sent_count'), ('received_count'), ('in_degree'), ('out_degree'), ('pass_through_day_count')
),
ranked AS (
    SELECT acct, feature, (rank() OVER by_value + count(*) OVER by_value) / 2 AS mean_rank
    FROM (UNPIVOT accounts ON COLUMNS(* EXCLUDE (acct, is_alert)) INTO NAME feature VALUE x)
    WINDOW by_value AS (PARTITION BY feature ORDER BY x)
)
SELECT x.feature AS feature_a, y.feature AS feature_b,
       if(count(DISTINCT a.mean_rank) > 1 AND count(DISTINCT b.mean_rank) > 1, corr(a.mean_rank, b.mean_rank), NULL)
           AS rank_correlation
FROM names x JOIN names y ON x.feature < y.feature
LEFT JOIN ranked a ON a.feature = x.feature
LEFT JOIN ranked b ON b.feature = y.feature AND b.acct = a.acct
GROUP BY x.feature, y.feature
