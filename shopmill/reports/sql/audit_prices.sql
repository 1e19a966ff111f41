SELECT product_id,
       count(*) AS records,
       count(*) FILTER (original_text IS NULL OR special_text IS NULL) AS missing,
       count(*) FILTER (original_text IS NOT NULL AND original_parsed IS NULL
                        OR special_text IS NOT NULL AND special_price IS NULL) AS unreadable,
       count(*) FILTER (in_hundredths) AS corrected,
       min(original_price) AS min_original,
       max(original_price) AS max_original
FROM {{parsed_documents}}
WHERE product_id IS NOT NULL
GROUP BY product_id
