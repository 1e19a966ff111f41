SELECT file_name, f[4] AS access_day,
       count(*) AS rows_loaded,
       count(DISTINCT f[2]) AS sessions,
       count(*) FILTER (f[5] = 'purchase') AS purchases
FROM {{checked_records}}
WHERE source_name = 'transaction' AND accepted
GROUP BY ALL
