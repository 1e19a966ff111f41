SELECT (3 - bit_count(grouping(main, category, product_type)))::INT AS depth,
       main, category, product_type,
       count(DISTINCT short_term) AS access_cnts,
       count(DISTINCT long_term) AS access_users,
       count(*) AS page_views,
       coalesce(sum(worth), 0)::BIGINT AS revenue_cents
FROM {{facts}}
WHERE main IS NOT NULL
GROUP BY ROLLUP (main, category, product_type)
