WITH steps AS (
    SELECT DISTINCT doc_id, short_term, product_id, action, last_updated
    FROM {{parsed_documents}}
    WHERE last_updated IS NOT NULL AND short_term <> '' AND product_id IS NOT NULL
)
SELECT doc_id, short_term, product_id, last_updated AS carted_at,
       (SELECT min(p.last_updated) FROM steps p
        WHERE p.action = 'purchase' AND p.short_term = c.short_term AND p.product_id = c.product_id
          AND p.last_updated BETWEEN c.last_updated AND c.last_updated + INTERVAL 60 MINUTE
       ) AS purchased_at
FROM steps c
WHERE action = 'add_cart'
