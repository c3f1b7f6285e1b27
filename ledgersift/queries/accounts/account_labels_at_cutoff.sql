WITH setting AS (SELECT count(*) > 0 AS predicting FROM alerts WHERE event_date > 80),
labelling AS (SELECT acct FROM alerts, setting WHERE NOT predicting OR event_date BETWEEN 81 AND 111)
SELECT DISTINCT acct,
       if(predicting, 'prediction', 'training') AS label_mode,
       if(acct IN (FROM labelling), 1, 0) AS is_alert
FROM legs, setting WHERE txn_date <= 80
