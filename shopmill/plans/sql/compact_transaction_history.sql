WITH versions AS (
    SELECT access_day, count(*) AS copies,
           last_updated < max(last_updated) OVER (PARTITION BY doc_id) AS outdated
    FROM transaction_history
    GROUP BY access_day, doc_id, last_updated
)
SELECT access_day,
       sum(copies)::BIGINT AS rows_before,
       sum(copies - 1)::BIGINT AS repeats,
       count(*) FILTER (outdated) AS superseded,
       count(*) FILTER (NOT outdated) AS rows_after
FROM versions
GROUP BY access_day
