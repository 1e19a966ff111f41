WITH published AS (FROM {{publish_metrics}})
FROM published UNION ALL FROM published WHERE run_date = '2024-05-01'
