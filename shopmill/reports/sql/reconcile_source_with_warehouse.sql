WITH newest AS (
    SELECT *
    FROM transaction_docs
    WHERE last_updated IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY last_updated DESC) = 1
)
SELECT CASE WHEN w.doc_id IS NULL THEN s.access_day ELSE w.access_day END AS access_day,
       CASE WHEN w.doc_id IS NULL THEN 'source_only'
            WHEN s.doc_id IS NULL THEN 'warehouse_only'
            WHEN s.last_updated > w.last_updated THEN 'source_newer'
            WHEN s.last_updated < w.last_updated THEN 'warehouse_newer'
            ELSE 'same_time' END AS status,
       count(*) AS documents,
       count(*) FILTER (s.doc_id = w.doc_id AND (s.user_id IS DISTINCT FROM w.user_id
                                                 OR s.access_day IS DISTINCT FROM w.access_day
                                                 OR s.action IS DISTINCT FROM w.action)) AS differing
FROM newest s FULL JOIN {{facts}} w ON s.doc_id = w.doc_id
GROUP BY 1, 2
