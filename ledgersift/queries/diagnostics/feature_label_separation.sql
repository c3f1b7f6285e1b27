WITH ranked AS (
    SELECT feature, is_alert, x,
           (rank() OVER by_value + count(*) OVER by_value) / 2 AS mean_rank
    FROM (UNPIVOT accounts ON COLUMNS(* EXCLUDE (acct, is_alert)) INTO NAME feature VALUE x)
    WINDOW by_value AS (PARTITION BY feature ORDER BY x)
)
SELECT feature,
       avg(x) FILTER (is_alert = 1) AS mean_alerted,
       avg(x) FILTER (is_alert = 0) AS mean_other,
       (avg(mean_rank) FILTER (is_alert = 1) - (sum(is_alert) + 1) / 2) / nullif(sum(1 - is_alert), 0) AS auc
FROM (VALUES ('sent_count'), ('received_count'), ('in_degree'), ('out_degree'), ('pass_through_day_count')) f(feature)
LEFT JOIN ranked USING (feature) GROUP BY feature
