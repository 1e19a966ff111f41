WITH staged AS (FROM {{stage_registered_sources}}),
     transaction_history AS (
         FROM transaction_history
         UNION ALL
         FROM {{ingest_transactions}} WHERE 'transaction' IN (SELECT source_name FROM staged)),
     user_history AS (
         FROM user_history
         UNION ALL
         FROM {{ingest_users}} WHERE 'user' IN (SELECT source_name FROM staged))
SELECT 'staged' AS phase, source_name AS name, rows_staged AS records FROM staged
UNION ALL SELECT 'loaded', 'transaction', count(*) FROM transaction_history
UNION ALL SELECT 'loaded', 'user', count(*) FROM user_history
UNION ALL BY NAME
SELECT 'exported' AS phase, metric_table AS name, * EXCLUDE (metric_table) FROM {{metric_tables}}
