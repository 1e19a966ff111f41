WITH RECURSIVE accepted AS (FROM {{ingest_transactions}}), nodes AS (
    SELECT DISTINCT doc_id, last_updated, NULL::VARCHAR AS path, TRY_CAST(details AS JSON) AS node
    FROM transaction_docs SEMI JOIN accepted USING (doc_id, last_updated)
    UNION ALL
    SELECT doc_id, last_updated, concat_ws('.', parents.path, member.key), member.value
    FROM (FROM nodes WHERE json_type(node) = 'OBJECT') parents, json_each(node) member
), added AS (
    SELECT doc_id, last_updated,
           CASE WHEN path IN (SELECT column_name FROM (DESCRIBE transaction_docs))
                THEN 'details.' || path ELSE path END AS name,
           min(nullif(node ->> '$', '')) AS text
    FROM nodes
    WHERE json_type(node) IS DISTINCT FROM 'OBJECT'
      AND path NOT IN ('product_id', 'product_name', 'main', 'category', 'product_type',
                       'original_price', 'special_price', 'quantity')
    GROUP BY ALL
), filled AS (
    SELECT doc_id, last_updated, list(name ORDER BY name) AS names, list(text ORDER BY name) AS texts
    FROM added WHERE text IS NOT NULL GROUP BY ALL
)
SELECT accepted.*, coalesce(names, []) AS added_names, coalesce(texts, []) AS added_values,
       (SELECT count(DISTINCT name) FROM added) AS added_columns
FROM accepted LEFT JOIN filled USING (doc_id, last_updated)
