WITH members AS (
    SELECT user_id,
           timezone('UTC', register_date)::DATE AS registered,
           strftime(registered, '%Y-%m') AS cohort
    FROM {{profiles}}
), sizes AS (
    SELECT cohort, count(*) AS cohort_users FROM members GROUP BY cohort
)
SELECT cohort,
       date_diff('month', registered, access_date)::INT AS months_since,
       cohort_users,
       count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) FILTER (action = 'purchase') AS buyers,
       active_users / cohort_users AS retention
FROM {{dated_history}} JOIN members USING (user_id) JOIN sizes USING (cohort)
WHERE months_since >= 0
GROUP BY cohort, months_since, cohort_users
