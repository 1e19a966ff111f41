SELECT doc_id, last_updated, action,
       CASE WHEN action = 'view' AND regexp_full_match(details, '\s*\{\s*\}\s*') THEN NULL
            ELSE details END AS details
FROM transaction_docs
