WITH offers AS (
    SELECT *, true AS is_stored FROM user_history
    UNION ALL
    SELECT *, false FROM {{accepted_users}}
)
SELECT * EXCLUDE (is_stored),
       CASE WHEN is_stored THEN 'kept'
            WHEN bool_or(is_stored) OVER (PARTITION BY user_id) THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM offers
QUALIFY row_number() OVER (PARTITION BY user_id
                           ORDER BY last_updated DESC, doc_id DESC, is_stored DESC) = 1
