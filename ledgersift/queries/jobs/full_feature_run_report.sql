WITH setting AS (SELECT cutoff, EXISTS (FROM alerts WHERE event_date > cutoff) AS predicting FROM bounds),
flagged AS (
    SELECT DISTINCT acct FROM alerts, setting
    WHERE acct IS NOT NULL AND (NOT predicting OR event_date - cutoff BETWEEN 1 AND 31)
),
counts AS (
    SELECT count(*) AS account_count, count(*) FILTER (acct IN (FROM flagged)) AS positives FROM accounts
),
ledger AS (SELECT count(*) AS transfer_count, count(DISTINCT currency_type) AS currency_count FROM transfers)
SELECT cutoff AS cutoff_day, transfer_count, currency_count, account_count,
       78 + 4 * currency_count AS feature_count,
       if(predicting, 'prediction', 'training') AS label_mode,
       (SELECT count(*) FROM flagged) AS flagged_accounts,
       positives,
       positives / nullif(account_count, 0) AS positive_rate
FROM setting, counts, ledger
