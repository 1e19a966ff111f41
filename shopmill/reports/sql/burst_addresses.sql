WITH requests AS (
    SELECT *,
           count(*) OVER (PARTITION BY ip ORDER BY epoch_us(last_updated)
                          RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW) AS burst
    FROM {{facts}}
    WHERE ip IS NOT NULL
)
SELECT ip,
       max(burst) AS peak_records,
       first(last_updated ORDER BY burst DESC, last_updated) AS peak_at,
       count(*) AS records,
       count(DISTINCT long_term) AS visitors
FROM requests
GROUP BY ip
HAVING peak_records >= 10
