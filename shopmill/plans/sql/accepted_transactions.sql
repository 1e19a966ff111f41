-- Cleaned transactions that have every required value.
SELECT *
FROM {{cleaned_transactions}}
WHERE COLUMNS(['user_id', 'short_term', 'long_term', 'access_day', 'last_updated']) IS NOT NULL
