SELECT nullif(COLUMNS(['doc_id', 'user_id', 'short_term', 'long_term', 'access_day', 'action',
                       'device', 'user_agent', 'source', 'ip']), ''),
       last_updated,
       nullif(COLUMNS(['product_id', 'product_name', 'main', 'category', 'product_type']), ''),
       original_price, special_price, quantity
FROM {{parsed_documents}}
WHERE ip IS NULL OR ip NOT IN {{listed_ips}}
