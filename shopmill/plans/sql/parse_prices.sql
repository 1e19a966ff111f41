SELECT doc_id, last_updated,
       original_text AS original_price_text,
       special_text AS special_price_text,
       original_parsed AS original_price,
       special_price
FROM {{parsed_documents}}
