WITH facts AS {{facts}},
touches AS (
    SELECT *
    FROM facts
    QUALIFY row_number() OVER (PARTITION BY user_id, short_term ORDER BY last_updated, doc_id) = 1
), credits AS (
    SELECT CASE WHEN t.doc_id IS NULL THEN p.source ELSE t.source END AS source,
           p.worth,
           row_number() OVER (PARTITION BY p.doc_id ORDER BY t.last_updated, t.doc_id) AS place,
           count(*) OVER (PARTITION BY p.doc_id) AS places
    FROM facts p
    LEFT JOIN touches t
      ON t.user_id = p.user_id
     AND t.last_updated BETWEEN p.last_updated - INTERVAL 168 HOUR AND p.last_updated
    WHERE p.bought
)
SELECT source,
       coalesce(sum(worth) FILTER (place = 1), 0)::BIGINT AS first_touch_cents,
       coalesce(sum(worth) FILTER (place = places), 0)::BIGINT AS last_touch_cents,
       sum(worth / places) AS linear_cents
FROM credits
GROUP BY source
