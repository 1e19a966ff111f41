WITH facts AS {{facts}},
carts AS (
    SELECT doc_id, user_id, product_id, quantity, last_updated AS carted_at,
           (SELECT min(p.last_updated) FROM facts p
            WHERE p.bought AND p.user_id = c.user_id AND p.product_id = c.product_id
              AND p.last_updated >= c.last_updated) AS bought_later_at
    FROM facts c
    WHERE action = 'add_cart' AND product_id IS NOT NULL
      AND last_updated < TIMESTAMPTZ '2024-04-30 00:00:00+00'
)
SELECT *
FROM carts
WHERE bought_later_at IS NULL OR bought_later_at > carted_at + INTERVAL 24 HOUR
