-- The three marketing tables stacked, with nulls where a table lacks a column.
SELECT metric_table, stamp, country, main, category, product_type, access_cnts, access_users,
       page_views, pv_per_user, total_access_cnts, total_purchase
FROM (SELECT 'view_stats' AS metric_table, * FROM {{view_stats}}
      UNION ALL BY NAME
      SELECT 'product_stats' AS metric_table, * FROM {{product_stats}}
      UNION ALL BY NAME
      SELECT 'conversion_stats' AS metric_table, * FROM {{conversion_stats}})
