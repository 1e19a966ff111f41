WITH daily AS (
    SELECT source, access_date, count(DISTINCT short_term) AS n
    FROM {{dated_history}}
    WHERE access_date IS NOT NULL
    GROUP BY ALL
), lookback AS (
    SELECT s.source, d.access_date, back, coalesce(daily.n, 0) AS n
    FROM (SELECT DISTINCT source FROM daily) s
    JOIN (SELECT DISTINCT access_date, unnest(range(29))::INT AS back FROM daily) d
      ON d.access_date >= (SELECT min(access_date) + 28 FROM daily)
    LEFT JOIN daily
      ON daily.source IS NOT DISTINCT FROM s.source AND daily.access_date = d.access_date - back
)
SELECT source, access_date,
       max(n) FILTER (back = 0) AS sessions,
       avg(n) FILTER (back > 0) AS baseline,
       (sessions - baseline) / nullif(stddev_samp(n) FILTER (back > 0), 0) AS z_score,
       coalesce(abs(round(z_score, 6)) > 3, false) AS is_anomaly
FROM lookback
GROUP BY source, access_date
