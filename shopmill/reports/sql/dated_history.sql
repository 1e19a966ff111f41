-- Every loaded transaction row, with its access_day as a date where it is a real one.
SELECT *,
       CASE WHEN regexp_full_match(access_day, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 AND access_day >= '0001'
            THEN TRY_CAST(access_day AS DATE) END AS access_date
FROM transaction_history
