SELECT access_day AS stamp,
       count(DISTINCT short_term) AS access_cnts,
       count(DISTINCT long_term) AS access_users,
       count(DISTINCT short_term) FILTER (bought) AS buying_sessions,
       count(DISTINCT long_term) FILTER (bought) AS buying_visitors,
       buying_sessions / access_cnts AS conversion_rate,
       sum(worth)::BIGINT AS revenue_cents
FROM {{facts}}
GROUP BY access_day
