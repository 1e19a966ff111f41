SELECT country,
       count(DISTINCT user_id) AS total_access_cnts,
       count(DISTINCT user_id) FILTER (action = 'purchase') AS total_purchase
FROM transaction_docs LEFT JOIN {{profiles}} USING (user_id)
WHERE user_id <> ''
GROUP BY country
