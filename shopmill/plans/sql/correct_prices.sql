SELECT doc_id, last_updated, original_parsed AS entered_price, original_price, special_price
FROM {{parsed_documents}}
