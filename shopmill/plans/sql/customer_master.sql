WITH facts AS (FROM {{facts}}), activity AS (
    SELECT user_id, max(last_updated) AS last_seen, count(DISTINCT short_term) AS sessions,
           count(DISTINCT short_term) FILTER (bought) AS orders, sum(worth)::BIGINT AS revenue_cents
    FROM facts GROUP BY user_id
), consents AS (
    SELECT info ->> '$.user_id' AS user_id,
           CASE WHEN json_type(info, '$.newsletter') = 'BOOLEAN'
                THEN (info ->> '$.newsletter') = 'true' END AS newsletter
    FROM (SELECT *, TRY_CAST(body AS JSON) AS info FROM mixed_docs)
    WHERE source_name = 'private_info' AND json_type(info, '$.user_id') = 'VARCHAR'
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY last_updated DESC, doc_id DESC) = 1
), shown AS (
    SELECT user_id, list_sort(list(DISTINCT experiment)) AS experiments
    FROM ab_test_docs WHERE experiment IS NOT NULL GROUP BY user_id
), brands AS (
    SELECT product_id, brand FROM product_docs
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY last_updated DESC, doc_id DESC) = 1
), favourites AS (
    SELECT user_id, brand AS favourite_brand
    FROM facts JOIN brands USING (product_id)
    WHERE bought AND brand IS NOT NULL
    GROUP BY user_id, brand
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, brand) = 1
)
SELECT user_id, email, country, membership, newsletter, coalesce(experiments, []) AS experiments,
       last_seen, coalesce(sessions, 0) AS sessions, coalesce(orders, 0) AS orders,
       coalesce(revenue_cents, 0) AS revenue_cents, favourite_brand
FROM {{profiles}} FULL JOIN activity USING (user_id)
LEFT JOIN consents USING (user_id)
LEFT JOIN shown USING (user_id)
LEFT JOIN favourites USING (user_id)
