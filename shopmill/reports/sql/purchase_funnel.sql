WITH facts AS {{facts}},
views AS (
    SELECT *
    FROM facts
    WHERE action = 'view' AND product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY short_term, product_id
                               ORDER BY last_updated, doc_id) = 1
), carts AS (
    SELECT *,
           (SELECT min(c.last_updated) FROM facts c
            WHERE c.action = 'add_cart' AND c.short_term = v.short_term
              AND c.product_id = v.product_id AND c.last_updated >= v.last_updated) AS carted_at
    FROM views v
), journeys AS (
    SELECT *,
           EXISTS (FROM facts p
                   WHERE p.bought AND p.short_term = c.short_term
                     AND p.product_id = c.product_id AND p.last_updated >= c.carted_at) AS paid
    FROM carts c
)
SELECT main, category,
       count(*) AS viewed,
       count(carted_at) AS carted,
       count(*) FILTER (paid) AS purchased,
       carted / viewed AS cart_rate,
       purchased / nullif(carted, 0) AS checkout_rate
FROM journeys
GROUP BY main, category
