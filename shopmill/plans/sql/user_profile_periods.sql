WITH versions AS (
    SELECT *
    FROM user_history
    QUALIFY row_number() OVER (PARTITION BY user_id, last_updated ORDER BY doc_id DESC) = 1
), changes AS (
    SELECT *
    FROM versions
    QUALIFY (country, membership, credit_card) IS DISTINCT FROM
            lag((country, membership, credit_card)) OVER (PARTITION BY user_id ORDER BY last_updated)
)
SELECT user_id, row_number() OVER in_order::INT AS version, country, membership, credit_card,
       last_updated AS valid_from, lead(last_updated) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY user_id ORDER BY last_updated)
