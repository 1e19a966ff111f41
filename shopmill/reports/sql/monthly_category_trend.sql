WITH monthly AS (
    SELECT date_trunc('month', access_date) AS first_day, main, category,
           count(*) AS page_views,
           count(DISTINCT long_term) AS access_users
    FROM {{facts}}
    WHERE main IS NOT NULL AND access_date IS NOT NULL
    GROUP BY ALL
)
SELECT strftime(m.first_day, '%Y-%m') AS stamp, m.main, m.category, m.page_views, m.access_users,
       m.page_views / sum(m.page_views) OVER (PARTITION BY m.first_day) AS share,
       coalesce(p.page_views, 0) AS previous_views,
       m.page_views / p.page_views AS growth_ratio
FROM monthly m
LEFT JOIN monthly p
  ON p.main = m.main AND p.category IS NOT DISTINCT FROM m.category
 AND p.first_day = m.first_day - INTERVAL 1 MONTH
