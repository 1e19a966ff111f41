(WITH transaction_history AS (FROM transaction_history WHERE last_updated < '2024-04-01 00:00:00Z'),
      user_history AS (FROM user_history WHERE last_updated < '2024-04-01 00:00:00Z')
 SELECT metric_table, DATE '2024-04-01' AS run_date,
        CASE WHEN metric_table = 'product_stats' THEN '2024-04' ELSE stamp END AS stamp,
        * EXCLUDE (metric_table, stamp)
 FROM {{metric_tables}})
UNION ALL
(WITH transaction_history AS (FROM transaction_history WHERE last_updated < '2024-05-01 00:00:00Z'),
      user_history AS (FROM user_history WHERE last_updated < '2024-05-01 00:00:00Z')
 SELECT metric_table, DATE '2024-05-01', * EXCLUDE (metric_table)
 FROM {{metric_tables}})
