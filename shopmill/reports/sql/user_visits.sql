WITH gaps AS (
    SELECT *, epoch_us(last_updated) - epoch_us(lag(last_updated) OVER in_order) AS gap
    FROM {{facts}}
    WINDOW in_order AS (PARTITION BY user_id ORDER BY last_updated, doc_id)
), numbered AS (
    SELECT *, count(*) FILTER (gap IS NULL OR gap > 1800000000) OVER in_order AS visit_no
    FROM gaps
    WINDOW in_order AS (PARTITION BY user_id ORDER BY last_updated, doc_id)
)
SELECT user_id, visit_no,
       min(last_updated) AS started_at,
       max(last_updated) AS ended_at,
       count(*) AS records,
       count(DISTINCT short_term) AS sessions
FROM numbered
GROUP BY user_id, visit_no
