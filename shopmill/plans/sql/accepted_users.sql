-- Cleaned users that have every required value.
SELECT *
FROM {{normalize_users}}
WHERE COLUMNS(* EXCLUDE (email, gender, credit_card)) IS NOT NULL
