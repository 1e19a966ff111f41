WITH sales AS (
    SELECT product_id, sum(worth) AS revenue FROM {{facts}} WHERE bought GROUP BY product_id
), products AS (
    SELECT product_id, coalesce(listed, false) AS listed, coalesce(revenue, 0) AS revenue
    FROM sales
    FULL JOIN (SELECT DISTINCT product_id, true AS listed FROM product_docs) USING (product_id)
    WHERE product_id IS NOT NULL
), ranked AS (
    SELECT *,
           sum(revenue) OVER (ORDER BY revenue DESC, product_id) AS so_far,
           sum(greatest(revenue, 0)) OVER () AS total
    FROM products
)
SELECT product_id, listed, revenue::BIGINT AS revenue_cents,
       CASE WHEN revenue > 0 THEN so_far / total END AS cumulative_share,
       CASE WHEN revenue <= 0 THEN 'D'
            WHEN (so_far - revenue) * 100 < total * 80 THEN 'A'
            WHEN (so_far - revenue) * 100 < total * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
