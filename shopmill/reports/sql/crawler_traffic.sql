WITH flagged AS (
    SELECT *, regexp_matches(lower(user_agent), 'bot|spider|yeti|yahoo|tumbir|yadex') AS crawls
    FROM transaction_docs
)
SELECT access_day,
       count(*) AS records,
       count(*) FILTER (crawls) AS crawler_records,
       count(DISTINCT short_term) FILTER (crawls) AS crawler_sessions,
       count(DISTINCT ip) FILTER (crawls) AS crawler_addresses,
       crawler_records / records AS crawler_share
FROM flagged
GROUP BY access_day
