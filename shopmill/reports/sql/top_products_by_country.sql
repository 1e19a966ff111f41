SELECT country,
       row_number() OVER (PARTITION BY country ORDER BY sum(worth) DESC, product_id)::INT AS place,
       product_id,
       sum(worth)::BIGINT AS revenue_cents,
       count(DISTINCT user_id) AS buyers
FROM {{facts}} LEFT JOIN {{profiles}} USING (user_id)
WHERE bought AND product_id IS NOT NULL
GROUP BY country, product_id
QUALIFY place <= 10
