WITH records AS (
    SELECT 'transaction' AS source_name, doc_id, last_updated FROM {{accepted_transactions}}
    UNION ALL
    SELECT 'user', doc_id, last_updated FROM {{accepted_users}}
), runs AS (
    SELECT DATE '2024-05-06' + unnest(range(3))::INT AS run_date
)
SELECT source_name, doc_id, last_updated,
       count(*) AS copies, min(run_date) AS first_run, max(run_date) AS last_run
FROM records
JOIN runs ON timezone('UTC', last_updated)::DATE BETWEEN run_date - 7 AND run_date - 1
GROUP BY ALL
