SELECT CASE grouping(channel, currency_type)
           WHEN 0 THEN 'channel_currency' WHEN 1 THEN 'channel' WHEN 2 THEN 'currency' ELSE 'all'
       END AS grouped_by,
       channel AS channel_code,
       currency_type,
       count(*) AS transfer_count,
       count(DISTINCT from_acct) AS sender_count,
       coalesce(sum(amt), 0) AS total_twd,
       count(*) FILTER (from_acct IN (FROM alerted) OR to_acct IN (FROM alerted)) AS alerted_transfer_count
FROM tx GROUP BY CUBE (channel, currency_type) HAVING count(*) > 0
