WITH first_versions AS (
    SELECT *
    FROM {{dated_history}}
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY last_updated) = 1
), lags AS (
    SELECT access_date,
           (timezone('UTC', last_updated)::DATE - access_date)::INT AS lag_days,
           count(*) AS records
    FROM first_versions
    WHERE access_date IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       sum(records) OVER (PARTITION BY access_date ORDER BY lag_days)
           / sum(records) OVER (PARTITION BY access_date) AS complete_share
FROM lags
