WITH active AS (
    SELECT DISTINCT long_term, date_trunc('week', access_date)::DATE AS week_start
    FROM {{dated_history}}
    WHERE access_date IS NOT NULL
), traced AS (
    SELECT *, lag(week_start) OVER (PARTITION BY long_term ORDER BY week_start) AS last_seen
    FROM active
), weeks AS (
    SELECT week_start,
           count(*) AS active_visitors,
           count(*) FILTER (last_seen IS NULL) AS new_visitors,
           count(*) FILTER (last_seen = week_start - 7) AS retained_visitors,
           count(*) FILTER (last_seen < week_start - 7) AS returned_visitors
    FROM traced
    GROUP BY week_start
)
SELECT w.*, coalesce(p.active_visitors, 0) - w.retained_visitors AS lost_visitors
FROM weeks w LEFT JOIN weeks p ON p.week_start = w.week_start - 7
