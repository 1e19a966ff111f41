WITH visits AS (
    SELECT DISTINCT long_term, access_date FROM {{dated_history}} WHERE access_date IS NOT NULL
)
SELECT d.access_date,
       count(DISTINCT long_term) FILTER (v.access_date = d.access_date) AS visitors_1d,
       count(DISTINCT long_term) FILTER (v.access_date > d.access_date - 7) AS visitors_7d,
       count(DISTINCT long_term) AS visitors_30d,
       visitors_1d / visitors_30d AS stickiness
FROM (SELECT DISTINCT access_date FROM visits) d
JOIN visits v ON v.access_date BETWEEN d.access_date - 29 AND d.access_date
GROUP BY d.access_date
