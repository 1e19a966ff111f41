WITH views AS (
    SELECT short_term, product_id, count(*) OVER (PARTITION BY product_id) AS sessions
    FROM transaction_history
    WHERE action = 'view' AND product_id IS NOT NULL
    GROUP BY short_term, product_id
)
SELECT a.product_id,
       row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id)::INT
           AS place,
       b.product_id AS related_id,
       count(*) AS shared_sessions,
       count(*) * (SELECT count(DISTINCT short_term) FROM views) / (a.sessions * b.sessions) AS lift
FROM views a JOIN views b ON a.short_term = b.short_term AND a.product_id <> b.product_id
GROUP BY a.product_id, a.sessions, b.product_id, b.sessions
HAVING count(*) >= 2
QUALIFY place <= 5
