WITH brands AS (
    SELECT product_id, first(brand ORDER BY last_updated DESC, doc_id DESC) AS brand
    FROM product_docs
    WHERE last_updated IS NOT NULL
    GROUP BY product_id
)
SELECT p.doc_id, p.user_id, p.source, p.product_id, p.main,
       p.last_updated AS purchased_at,
       strftime(timezone('UTC', p.last_updated), '%Y-%m') AS purchase_month,
       p.worth AS revenue_cents,
       u.country, u.gender, u.membership, brands.brand
FROM {{facts}} p
LEFT JOIN brands USING (product_id)
LEFT JOIN user_history u ON u.user_id = p.user_id AND u.last_updated <= p.last_updated
WHERE p.bought
QUALIFY row_number() OVER (PARTITION BY p.doc_id ORDER BY u.last_updated DESC, u.doc_id DESC) = 1
