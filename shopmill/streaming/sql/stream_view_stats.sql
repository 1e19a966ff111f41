SELECT access_day AS stamp,
       count(DISTINCT nullif(long_term, '')) AS access_users,
       count(DISTINCT nullif(short_term, '')) AS access_cnts,
       count(*) AS page_views,
       page_views / nullif(access_users, 0) AS pv_per_user
FROM (SELECT DISTINCT * FROM transaction_docs)
WHERE last_updated IS NOT NULL AND access_day <> '' AND (ip IS NULL OR ip NOT IN {{listed_ips}})
GROUP BY access_day
