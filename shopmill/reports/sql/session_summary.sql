SELECT short_term,
       first(long_term ORDER BY last_updated, doc_id) AS long_term,
       last(user_id ORDER BY last_updated, doc_id) AS user_id,
       first(source ORDER BY last_updated, doc_id) AS source,
       first(device ORDER BY last_updated, doc_id) AS device,
       min(last_updated) AS started_at,
       max(last_updated) AS ended_at,
       count(*) AS records,
       count(DISTINCT product_id) AS products,
       count(*) FILTER (bought) AS purchases,
       sum(worth)::BIGINT AS revenue_cents
FROM {{facts}}
GROUP BY short_term
