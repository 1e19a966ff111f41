SELECT main, category, product_type,
       count(DISTINCT short_term) AS access_cnts,
       count(DISTINCT long_term) AS access_users,
       count(*) AS page_views,
       page_views / nullif(access_users, 0) AS pv_per_user,
       '2024-05' AS stamp
FROM transaction_history
WHERE main IS NOT NULL
GROUP BY main, category, product_type
