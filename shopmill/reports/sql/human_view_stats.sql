WITH marked AS (
    SELECT *,
           bool_or(regexp_matches(lower(coalesce(user_agent, '')),
                                  'bot|spider|yeti|yahoo|tumbir|yadex'))
               OVER (PARTITION BY short_term) AS crawler
    FROM {{facts}}
)
SELECT access_day AS stamp,
       count(DISTINCT long_term) FILTER (NOT crawler) AS access_users,
       count(DISTINCT short_term) FILTER (NOT crawler) AS access_cnts,
       count(*) FILTER (NOT crawler) AS page_views,
       page_views / nullif(access_users, 0) AS pv_per_user,
       count(*) FILTER (crawler) AS crawler_views
FROM marked
GROUP BY access_day
