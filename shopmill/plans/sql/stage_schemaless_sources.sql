WITH staged AS (
    SELECT *, count(*) OVER (PARTITION BY source_name) AS records
    FROM mixed_docs
    WHERE source_name IN ('website', 'private_info', 'access_log')
      AND timezone('UTC', last_updated)::DATE BETWEEN '2024-05-01' AND '2024-05-07'
      AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT'
), cells AS (
    SELECT source_name, records, member.key AS column_name, member.value ->> '$' AS cell
    FROM staged, json_each(body) member
    WHERE member.key NOT IN ('doc_id', 'last_updated')
    UNION ALL SELECT source_name, records, 'doc_id', doc_id FROM staged
    UNION ALL SELECT source_name, records, 'last_updated', last_updated::VARCHAR FROM staged
)
SELECT source_name, column_name, records, count(*) FILTER (cell <> '') AS filled
FROM cells
GROUP BY ALL
