WITH newest AS (
    SELECT *, CAST(special_price::VARCHAR AS DECIMAL(18, 2)) * 100 * quantity AS worth
    FROM {{parsed_documents}}
    WHERE last_updated IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY last_updated DESC) = 1
)
SELECT access_day,
       count(*) AS purchases,
       count(*) FILTER (worth IS NULL) AS unpriced,
       coalesce(sum(worth), 0)::BIGINT AS revenue_cents
FROM newest
WHERE action = 'purchase'
GROUP BY access_day
