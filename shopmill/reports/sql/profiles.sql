-- Every user's newest row.
SELECT *
FROM user_history
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY last_updated DESC, doc_id DESC) = 1
