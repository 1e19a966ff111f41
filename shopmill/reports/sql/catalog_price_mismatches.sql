WITH checked AS (
    SELECT p.doc_id, p.product_id, p.last_updated AS purchased_at,
           p.special_cents AS charged_cents,
           CAST(CAST(c.special_price::VARCHAR AS DECIMAL(18, 2)) * 100 AS BIGINT) AS catalog_cents,
           CASE WHEN c.doc_id IS NULL THEN 'unlisted'
                WHEN catalog_cents IS NULL THEN 'unpriced'
                WHEN charged_cents > catalog_cents THEN 'overcharged'
                WHEN charged_cents < catalog_cents THEN 'undercharged' END AS finding
    FROM {{facts}} p
    LEFT JOIN product_docs c ON c.product_id = p.product_id AND c.last_updated <= p.last_updated
    WHERE p.bought AND p.product_id IS NOT NULL AND p.special_price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY p.doc_id
                               ORDER BY c.last_updated DESC, c.doc_id DESC) = 1
)
SELECT * FROM checked WHERE finding IS NOT NULL
