WITH cells AS (
    SELECT 'transaction' AS source_name, column_name, cell
    FROM transaction_docs UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        user_id, short_term, long_term, access_day, action, device, user_agent, source, ip))
    UNION ALL
    SELECT 'user', column_name, cell
    FROM user_docs UNPIVOT INCLUDE NULLS (cell FOR column_name IN (user_id, email, gender, country))
), counted AS (
    SELECT *, count(cell) OVER (PARTITION BY source_name, column_name, cell) AS frequency FROM cells
), profiled AS (
    SELECT 'transaction' AS source_name,
           unnest(['user_id', 'short_term', 'long_term', 'access_day', 'action', 'device',
                   'user_agent', 'source', 'ip']) AS column_name
    UNION ALL
    SELECT 'user', unnest(['user_id', 'email', 'gender', 'country'])
)
SELECT source_name, column_name,
       count(frequency) AS records,
       count(frequency) FILTER (cell IS NULL) AS null_values,
       count(*) FILTER (cell = '') AS empty_values,
       count(DISTINCT cell) AS distinct_values,
       max(length(cell))::INT AS max_length,
       first(cell ORDER BY frequency DESC, cell) AS top_value,
       nullif(max(frequency), 0) AS top_count
FROM profiled LEFT JOIN counted USING (source_name, column_name)
GROUP BY source_name, column_name
