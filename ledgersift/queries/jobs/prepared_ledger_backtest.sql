WITH cutoffs AS (SELECT days_back, cutoff - days_back AS day FROM bounds, (VALUES (0), (31)) steps(days_back)),
settings AS (SELECT *, EXISTS (FROM alerts WHERE event_date > day) AS predicting FROM cutoffs),
flagged AS (
    SELECT DISTINCT days_back, acct FROM alerts, settings
    WHERE acct IS NOT NULL AND (NOT predicting OR event_date - day BETWEEN 1 AND 31)
),
known AS (SELECT DISTINCT days_back, acct FROM legs, cutoffs WHERE txn_date <= day)
SELECT day AS cutoff_day,
       (SELECT count(*) FROM transfers WHERE txn_date <= day) AS transfer_count,
       (SELECT count(DISTINCT currency_type) FROM transfers) AS currency_count,
       (SELECT count(*) FROM known WHERE days_back = s.days_back) AS account_count,
       78 + 4 * (SELECT count(DISTINCT currency_type) FROM transfers) AS feature_count,
       if(predicting, 'prediction', 'training') AS label_mode,
       (SELECT count(*) FROM flagged WHERE days_back = s.days_back) AS flagged_accounts,
       (SELECT count(*) FROM known NATURAL JOIN flagged WHERE days_back = s.days_back) AS positives,
       (SELECT avg((f.acct IS NOT NULL)::INT) FROM known k LEFT JOIN flagged f USING (days_back, acct)
        WHERE k.days_back = s.days_back) AS positive_rate
FROM settings s
