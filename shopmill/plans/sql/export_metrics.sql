SELECT access_day AS stamp,
       count(DISTINCT long_term) AS access_users,
       count(DISTINCT short_term) AS access_cnts,
       count(*) AS page_views,
       page_views / access_users AS pv_per_user,
       CASE WHEN max(last_updated) < TIMESTAMPTZ '2024-04-15 00:00:00+00' THEN DATE '2024-04-15'
            ELSE DATE '2024-05-01' END AS exported_on
FROM transaction_history
WHERE last_updated < TIMESTAMPTZ '2024-05-01 00:00:00+00'
GROUP BY access_day
