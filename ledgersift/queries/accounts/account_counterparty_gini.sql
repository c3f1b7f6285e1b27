WITH ranked AS (
    SELECT acct, sent, count(*) AS c, row_number() OVER (PARTITION BY acct, sent ORDER BY count(*)) AS i
    FROM legs WHERE other IS NOT NULL GROUP BY acct, sent, other
),
sides AS (
    SELECT acct, sent, 2 * sum(i * c) / (count(*) * sum(c)) - (count(*) + 1) / count(*) AS gini
    FROM ranked GROUP BY acct, sent
)
SELECT acct,
       coalesce(max(gini) FILTER (sent), 0) AS recipient_concentration_gini,
       coalesce(max(gini) FILTER (NOT sent), 0) AS sender_concentration_gini
FROM accounts LEFT JOIN sides USING (acct) GROUP BY acct
