SELECT source, device,
       count(*) AS sessions,
       count(DISTINCT long_term) AS visitors,
       avg((records = 1)::INT) AS bounce_rate,
       avg((purchases > 0)::INT) AS conversion_rate,
       sum(revenue_cents)::BIGINT AS revenue_cents
FROM {{session_summary}}
GROUP BY source, device
