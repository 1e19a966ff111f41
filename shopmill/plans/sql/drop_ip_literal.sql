SELECT doc_id, last_updated, user_id, ip
FROM transaction_docs
WHERE ip IS NULL OR ip NOT IN {{listed_ips}}
