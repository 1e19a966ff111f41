-- Every transaction in its newest version, with prices and worth in cents.
SELECT *,
       CAST(CAST(original_price::VARCHAR AS DECIMAL(18, 2)) * 100 AS BIGINT) AS original_cents,
       CAST(CAST(special_price::VARCHAR AS DECIMAL(18, 2)) * 100 AS BIGINT) AS special_cents,
       action IS NOT DISTINCT FROM 'purchase' AS bought,
       coalesce(CASE WHEN bought THEN special_cents * quantity END, 0) AS worth
FROM {{dated_history}}
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY last_updated DESC) = 1
