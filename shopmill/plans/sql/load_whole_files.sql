SELECT file_name, source_name,
       count(record_no) AS records,
       count(*) FILTER (NOT accepted) AS bad_records,
       min(record_no) FILTER (NOT accepted) AS first_bad_record,
       CASE WHEN bad_records = 0 THEN 'loaded' ELSE 'failed' END AS status,
       CASE WHEN bad_records = 0 THEN records ELSE 0 END AS rows_loaded
FROM (SELECT DISTINCT file_name, source_name FROM staged_records)
LEFT JOIN {{checked_records}} USING (file_name, source_name)
WHERE source_name IN ('transaction', 'user')
GROUP BY file_name, source_name
