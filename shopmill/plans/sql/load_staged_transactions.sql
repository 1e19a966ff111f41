SELECT f[1] AS user_id, f[2] AS short_term, f[3] AS long_term, f[4] AS access_day, f[5] AS action,
       f[6] AS device, f[7] AS user_agent, f[8] AS source, f[9] AS ip, f[10] AS last_updated,
       f[11] AS product_id, f[12] AS product_name, f[13] AS main, f[14] AS category,
       f[15] AS product_type,
       TRY_CAST(f[16] AS DOUBLE) AS original_price,
       TRY_CAST(f[17] AS DOUBLE) AS special_price,
       TRY_CAST(f[18] AS BIGINT) AS quantity
FROM {{checked_records}}
WHERE source_name = 'transaction' AND accepted
