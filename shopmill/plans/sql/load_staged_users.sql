SELECT f[1] AS user_id, f[2] AS email, f[3] AS gender, TRY_CAST(f[4] AS BIGINT) AS age,
       f[5] AS country,
       TRY_CAST(f[6] AS BOOLEAN) AS credit_card,
       TRY_CAST(f[7] AS BOOLEAN) AS membership,
       f[8] AS register_date, f[9] AS last_updated
FROM {{checked_records}}
WHERE source_name = 'user' AND accepted
