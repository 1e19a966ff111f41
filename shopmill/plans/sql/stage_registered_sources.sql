WITH registered AS (
    SELECT DISTINCT unnest(sources) AS source_name
    FROM (FROM source_configs WHERE name = 'sources' ORDER BY inserted_at DESC LIMIT 1)
), delivered AS (
    SELECT 'transaction' AS source_name, last_updated,
           ip IS NULL OR ip NOT IN {{listed_ips}} AS is_staged
    FROM transaction_docs
    UNION ALL SELECT 'user', last_updated, true FROM user_docs
    UNION ALL SELECT 'product', last_updated, true FROM product_docs
    UNION ALL SELECT 'ab-test', last_updated, true FROM ab_test_docs
    UNION ALL SELECT source_name, last_updated, true FROM mixed_docs
              WHERE source_name NOT IN ('transaction', 'user', 'product', 'ab-test')
), week AS (
    FROM delivered WHERE timezone('UTC', last_updated)::DATE BETWEEN '2024-05-01' AND '2024-05-07'
)
SELECT source_name, DATE '2024-05-08' AS run_date,
       count(is_staged) AS rows_read, count(*) FILTER (is_staged) AS rows_staged
FROM registered LEFT JOIN week USING (source_name)
WHERE source_name IS NOT NULL
GROUP BY source_name
