SELECT acct, txn_date, r.other AS sender, s.other AS recipient, r.ts AS receive_time, s.ts AS send_time,
       (s.ts - r.ts) / 3600 AS time_to_forward
FROM alerted JOIN legs r USING (acct) JOIN legs s USING (acct, txn_date)
WHERE NOT r.sent AND s.sent AND s.ts > r.ts
