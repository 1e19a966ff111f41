-- Every staged data record split into its fields `f`, with whether it fits its source's layout.
WITH split AS (
    SELECT *,
           [nullif(CASE WHEN t[1] = '"' THEN replace(t[2:-2], '""', '"') ELSE t END, '')
            FOR t IN regexp_extract_all(csv_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS f
    FROM staged_records
    WHERE record_no > 1
), typed AS (
    SELECT *,
           [regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL OR t IS NULL
            FOR t IN f] AS whole,
           [regexp_full_match(t, '[0-9eE.+-]+') AND isfinite(TRY_CAST(t AS DOUBLE)) OR t IS NULL
            FOR t IN f] AS amount,
           [lower(t) IN ('true', 'false') OR t IS NULL FOR t IN f] AS flag
    FROM split
)
SELECT source_name, file_name, record_no, f,
       coalesce(CASE source_name
           WHEN 'transaction' THEN len(f) = 18 AND list_count(list_select(f, [1, 2, 3, 4, 10])) = 5
                                   AND amount[16] AND amount[17] AND whole[18]
           WHEN 'user' THEN len(f) = 9 AND list_count(list_select(f, [1, 4, 5, 7, 8, 9])) = 6
                            AND whole[4] AND flag[6] AND flag[7] END, false) AS accepted
FROM typed
