WITH offers AS (
    SELECT *, true AS is_stored FROM transaction_history
    UNION ALL
    SELECT *, false FROM {{accepted_transactions}}
)
SELECT * EXCLUDE (is_stored),
       CASE WHEN is_stored THEN 'kept'
            WHEN bool_or(is_stored) OVER (PARTITION BY doc_id) THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM offers
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY last_updated DESC, is_stored DESC) = 1
