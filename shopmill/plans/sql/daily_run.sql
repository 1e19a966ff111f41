WITH transaction_history AS (FROM transaction_history UNION ALL FROM {{ingest_transactions}}),
     user_history AS (FROM user_history UNION ALL FROM {{ingest_users}})
SELECT * FROM {{metric_tables}}
