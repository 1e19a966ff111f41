SELECT main,
       CASE WHEN original_cents > 0 AND special_cents BETWEEN 0 AND original_cents
            THEN ((original_cents - special_cents) * 10 // original_cents * 10)::INT
       END AS discount_band,
       count(*) FILTER (action = 'view') AS views,
       count(*) FILTER (action = 'add_cart') AS carts,
       count(*) FILTER (bought) AS purchases,
       sum(worth)::BIGINT AS revenue_cents,
       coalesce(sum((original_cents - special_cents) * quantity) FILTER (bought), 0)::BIGINT
           AS discount_cents
FROM {{facts}}
WHERE main IS NOT NULL
GROUP BY main, discount_band
