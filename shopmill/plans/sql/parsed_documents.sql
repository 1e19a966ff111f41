-- Every raw transaction document with its declared details read and its list price corrected.
WITH objects AS (
    SELECT *, TRY_CAST(details AS JSON) AS body FROM transaction_docs
), texts AS (
    SELECT * EXCLUDE (body),
           body ->> '$.product_id' AS product_id,
           body ->> '$.product_name' AS product_name,
           body ->> '$.main' AS main,
           body ->> '$.category' AS category,
           body ->> '$.product_type' AS product_type,
           body ->> '$.original_price' AS original_text,
           body ->> '$.special_price' AS special_text,
           body ->> '$.quantity' AS quantity_text
    FROM objects
)
SELECT *,
       TRY_CAST(regexp_extract(translate(original_text, 'eE,', '??'),
                               '\$([0-9]{0,4}.[0-9]{0,2})', 1) AS DOUBLE) AS original_parsed,
       TRY_CAST(regexp_extract(translate(special_text, 'eE,', '??'),
                               '\$([0-9]{0,4}.[0-9]{0,2})', 1) AS DOUBLE) AS special_price,
       coalesce(special_price / nullif(original_parsed, 0) < 0.1::DOUBLE, false) AS in_hundredths,
       CASE WHEN in_hundredths THEN original_parsed / 100 ELSE original_parsed END AS original_price,
       CASE WHEN regexp_full_match(quantity_text, '[+-]?[0-9]+')
            THEN TRY_CAST(quantity_text AS BIGINT) END AS quantity
FROM texts
