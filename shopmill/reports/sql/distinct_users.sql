SELECT action,
       count(DISTINCT short_term) AS access_cnts,
       count(DISTINCT long_term) AS access_users,
       count(*) AS page_views,
       page_views / nullif(access_users, 0) AS pv_per_user
FROM transaction_history
GROUP BY action
