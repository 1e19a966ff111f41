WITH delivered AS (
    SELECT doc_id, nullif(short_term, '') AS short_term, nullif(long_term, '') AS long_term,
           last_updated,
           (arrived_at >= '2024-05-03 00:00:00Z')::INT + (arrived_at >= '2024-05-08 00:00:00Z')::INT
               AS batch
    FROM transaction_feed
), reached AS (
    SELECT batch, floor(epoch(max(last_updated)) / 3600) - 2 AS open_from
    FROM delivered GROUP BY batch
), versions AS (
    SELECT doc_id, short_term, long_term, last_updated, floor(epoch(last_updated) / 3600) AS hour,
           min(batch) AS first_batch
    FROM delivered GROUP BY ALL
), judged AS (
    SELECT *, hour IS NOT NULL
              AND NOT EXISTS (FROM reached WHERE batch < first_batch AND open_from > hour) AS on_time
    FROM versions
)
SELECT to_timestamp(hour * 3600) AS hour_start,
       count(DISTINCT short_term) FILTER (on_time) AS access_cnts,
       count(DISTINCT long_term) FILTER (on_time) AS access_users,
       count(*) FILTER (on_time) AS page_views,
       page_views / nullif(access_users, 0) AS pv_per_user,
       count(*) FILTER (NOT on_time) AS late_records,
       CASE WHEN hour IS NULL THEN 'untimed'
            WHEN hour < (SELECT max(open_from) FROM reached) THEN 'final'
            ELSE 'open' END AS status
FROM judged
GROUP BY hour
