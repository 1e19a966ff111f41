WITH gaps AS (
    SELECT *, epoch_us(last_updated) - epoch_us(lag(last_updated) OVER in_order) AS gap
    FROM (SELECT DISTINCT * FROM transaction_docs)
    WHERE last_updated IS NOT NULL AND long_term <> ''
    WINDOW in_order AS (PARTITION BY long_term ORDER BY last_updated, doc_id)
), numbered AS (
    SELECT *, count(*) FILTER (gap > 1800000000) OVER in_order AS visit_no
    FROM gaps
    WINDOW in_order AS (PARTITION BY long_term ORDER BY last_updated, doc_id)
)
SELECT long_term,
       min(last_updated) AS started_at,
       max(last_updated) AS ended_at,
       count(*) AS records,
       count(*) FILTER (action = 'purchase') AS purchases
FROM numbered
GROUP BY long_term, visit_no
