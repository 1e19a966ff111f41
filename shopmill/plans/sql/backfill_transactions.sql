WITH runs AS (
    SELECT DATE '2024-05-06' + unnest(range(5))::INT AS run_date
), offers AS (
    SELECT run_date, doc_id,
           max(last_updated) AS offered_time,
           max(max(last_updated)) OVER (PARTITION BY doc_id ORDER BY run_date
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stored_time
    FROM {{accepted_transactions}}
    JOIN runs ON timezone('UTC', last_updated)::DATE BETWEEN run_date - 7 AND run_date - 1
    GROUP BY run_date, doc_id
), outcomes AS (
    SELECT run_date,
           count(doc_id) AS offered,
           count(doc_id) FILTER (stored_time IS NULL) AS inserted,
           count(doc_id) FILTER (stored_time < offered_time) AS updated,
           count(doc_id) FILTER (stored_time >= offered_time) AS unchanged
    FROM runs LEFT JOIN offers USING (run_date)
    GROUP BY run_date
)
SELECT *, sum(inserted) OVER (ORDER BY run_date)::BIGINT AS table_rows FROM outcomes
