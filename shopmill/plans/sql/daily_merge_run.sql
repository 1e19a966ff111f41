WITH transaction_history AS (
    FROM (SELECT *, true AS is_stored FROM transaction_history
          UNION ALL
          SELECT *, false FROM {{ingest_transactions}})
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY last_updated DESC, is_stored DESC) = 1
), user_history AS (
    FROM (SELECT *, true AS is_stored FROM user_history
          UNION ALL
          SELECT *, false FROM {{ingest_users}})
    QUALIFY row_number() OVER (PARTITION BY user_id
                               ORDER BY last_updated DESC, doc_id DESC, is_stored DESC) = 1
)
SELECT * FROM {{metric_tables}}
