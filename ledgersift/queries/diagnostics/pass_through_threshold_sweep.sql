WITH rules AS (
    SELECT threshold,
           count(*) FILTER (pass_through_day_count >= threshold) AS flagged,
           count(*) FILTER (pass_through_day_count >= threshold AND is_alert = 1) AS true_positives,
           true_positives / flagged AS precision_score,
           if(sum(is_alert) = 0, 0, true_positives / sum(is_alert)) AS recall_score,
           2 * true_positives / (flagged + sum(is_alert)) AS f1_score
    FROM accounts, (SELECT DISTINCT pass_through_day_count AS threshold FROM accounts) GROUP BY threshold
)
SELECT *, row_number() OVER (ORDER BY f1_score DESC, threshold DESC) = 1 AS is_best FROM rules
