SELECT access_day AS stamp,
       count(DISTINCT long_term) AS access_users,
       count(DISTINCT short_term) AS access_cnts,
       count(*) AS page_views,
       page_views / nullif(access_users, 0) AS pv_per_user
FROM transaction_history
GROUP BY access_day
ORDER BY access_day
