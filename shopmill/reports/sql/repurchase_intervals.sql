WITH dates AS (
    SELECT DISTINCT user_id, main, category, access_date
    FROM {{facts}}
    WHERE bought AND main IS NOT NULL AND category IS NOT NULL AND access_date IS NOT NULL
), waits AS (
    SELECT *,
           (access_date - lag(access_date) OVER (PARTITION BY user_id, main, category
                                                 ORDER BY access_date))::INT AS wait
    FROM dates
)
SELECT main, category,
       count(DISTINCT user_id) AS repeat_buyers,
       count(*) AS gaps,
       avg(wait) AS mean_days,
       list(wait ORDER BY wait)[(gaps + 1) // 2] AS median_days,
       list(wait ORDER BY wait)[(gaps * 9 + 9) // 10] AS p90_days
FROM waits
WHERE wait IS NOT NULL
GROUP BY main, category
