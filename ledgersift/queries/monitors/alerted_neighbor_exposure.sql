WITH dealings AS (
    SELECT acct, other, sent, amt,
           other IN (FROM alerted) AS with_alerted,
           EXISTS (
               FROM links k WHERE k.from_acct = l.other AND k.to_acct <> l.acct AND k.to_acct IN (FROM alerted)
           ) AS pays_other_alerted
    FROM legs l WHERE acct <> other
)
SELECT acct,
       count(DISTINCT other) AS neighbor_count,
       count(DISTINCT other) FILTER (with_alerted) AS alerted_neighbor_count,
       coalesce(sum(amt) FILTER (sent AND with_alerted), 0) AS sent_to_alerted_twd,
       coalesce(sum(amt) FILTER (NOT sent AND with_alerted), 0) AS received_from_alerted_twd,
       count(DISTINCT other) FILTER (NOT sent AND pays_other_alerted) AS shared_sender_count
FROM accounts LEFT JOIN dealings USING (acct) GROUP BY acct
