WITH visits AS (
    SELECT long_term, product_id, count(*) OVER (PARTITION BY product_id) AS audience
    FROM transaction_history
    WHERE product_id IS NOT NULL
    GROUP BY long_term, product_id
    QUALIFY audience >= 5
)
SELECT a.product_id AS product_a,
       b.product_id AS product_b,
       count(*) AS shared_visitors,
       count(*) / (a.audience + b.audience - count(*)) AS similarity
FROM visits a JOIN visits b ON a.long_term = b.long_term AND a.product_id < b.product_id
GROUP BY a.product_id, a.audience, b.product_id, b.audience
HAVING similarity >= 0.15
