WITH views AS (
    SELECT category, lag(category) OVER in_order AS came_from, lead(category) OVER in_order AS goes_to
    FROM {{facts}}
    WHERE action = 'view' AND category IS NOT NULL
    WINDOW in_order AS (PARTITION BY short_term ORDER BY last_updated, doc_id)
), steps AS (
    SELECT came_from AS from_category, category AS to_category FROM views
    UNION ALL
    SELECT category, NULL FROM views WHERE goes_to IS NULL
)
SELECT from_category, to_category,
       count(*) AS moves,
       count(*) / sum(count(*)) OVER (PARTITION BY from_category) AS share
FROM steps
GROUP BY from_category, to_category
