WITH RECURSIVE nodes AS (
    SELECT DISTINCT doc_id, last_updated, NULL::VARCHAR AS path, TRY_CAST(details AS JSON) AS node
    FROM transaction_docs
    UNION ALL
    SELECT doc_id, last_updated, concat_ws('.', parents.path, member.key), member.value
    FROM (FROM nodes WHERE json_type(node) = 'OBJECT') parents, json_each(node) member
), leaves AS (
    SELECT *,
           CASE coalesce(json_type(node), 'NULL')
                WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
                WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS kind
    FROM nodes
    WHERE path IS NOT NULL
)
SELECT doc_id, last_updated, path,
       kind AS json_type,
       CASE WHEN kind IN ('string', 'boolean') THEN node ->> '$' END AS text_value,
       CASE WHEN kind = 'number' THEN TRY_CAST(node AS DOUBLE) END AS number_value,
       CASE WHEN kind = 'array' THEN node ->> '$[*]' END AS list_values
FROM leaves
WHERE kind <> 'object'
