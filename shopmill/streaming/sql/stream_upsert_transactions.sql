SELECT *
FROM {{accepted_transactions}}
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY last_updated DESC) = 1
