SELECT country, count(*) AS total_access_cnts, count(*) FILTER (bought) AS total_purchase
FROM {{purchase_flag}} LEFT JOIN user_history USING (user_id)
GROUP BY country
