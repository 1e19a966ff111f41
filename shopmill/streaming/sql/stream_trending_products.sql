WITH views AS (
    SELECT product_id, long_term,
           to_timestamp((floor(epoch(last_updated) / 7200) - unnest(range(3))) * 7200)
               AS window_start
    FROM {{parsed_documents}}
    WHERE action = 'view' AND last_updated IS NOT NULL AND long_term IS NOT NULL
      AND product_id IS NOT NULL
)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start
                          ORDER BY count(DISTINCT long_term) DESC, product_id)::INT AS place,
       product_id,
       count(DISTINCT long_term) AS visitors
FROM views
GROUP BY window_start, product_id
QUALIFY place <= 5
