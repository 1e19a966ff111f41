SELECT path, json_type,
       CASE WHEN path IN ('product_id', 'product_name', 'main', 'category', 'product_type',
                          'original_price', 'special_price', 'quantity') THEN 'declared'
            WHEN path IN ('doc_id', 'user_id', 'short_term', 'long_term', 'access_day', 'action',
                          'device', 'user_agent', 'source', 'ip', 'last_updated', 'details')
                THEN 'collides'
            ELSE 'unknown' END AS status,
       count(DISTINCT doc_id) AS documents,
       min(last_updated) AS first_seen,
       max(last_updated) AS last_seen
FROM {{flatten_details}}
GROUP BY path, json_type
