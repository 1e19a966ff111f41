SELECT 'transaction' AS source_name, doc_id, last_updated,
       concat_ws(',', CASE WHEN nullif(user_id, '') IS NULL THEN 'user_id' END,
                      CASE WHEN nullif(short_term, '') IS NULL THEN 'short_term' END,
                      CASE WHEN nullif(long_term, '') IS NULL THEN 'long_term' END,
                      CASE WHEN nullif(access_day, '') IS NULL THEN 'access_day' END,
                      CASE WHEN last_updated IS NULL THEN 'last_updated' END) AS missing_columns
FROM transaction_docs
WHERE missing_columns <> ''
UNION ALL
SELECT 'user', doc_id, last_updated,
       concat_ws(',', CASE WHEN nullif(user_id, '') IS NULL THEN 'user_id' END,
                      CASE WHEN age IS NULL THEN 'age' END,
                      CASE WHEN nullif(country, '') IS NULL THEN 'country' END,
                      CASE WHEN membership IS NULL THEN 'membership' END,
                      CASE WHEN register_date IS NULL THEN 'register_date' END,
                      CASE WHEN last_updated IS NULL THEN 'last_updated' END) AS missing_columns
FROM user_docs
WHERE missing_columns <> ''
