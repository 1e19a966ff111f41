WITH people AS (
    SELECT *, CASE WHEN age BETWEEN 1 AND 119 THEN (age // 10 * 10)::INT END AS age_band
    FROM {{purchase_flag}} LEFT JOIN {{profiles}} USING (user_id)
)
SELECT grouping(country, gender, age_band, membership)::INT AS rolled_up,
       country, gender, age_band, membership,
       count(*) AS users,
       count(*) FILTER (bought) AS buyers,
       buyers / users AS conversion_rate
FROM people
GROUP BY CUBE (country, gender, age_band, membership)
HAVING count(*) > 0
