WITH facts AS {{facts}},
winners AS (
    FROM facts WHERE last_updated >= TIMESTAMPTZ '2024-04-24 00:00:00+00'
), touched AS (
    SELECT access_day FROM winners
    UNION
    SELECT arg_max(access_day, last_updated)
    FROM transaction_history
    WHERE last_updated < TIMESTAMPTZ '2024-04-24 00:00:00+00'
      AND doc_id IN (SELECT doc_id FROM winners)
    GROUP BY doc_id
)
SELECT access_day AS stamp,
       count(DISTINCT long_term) AS access_users,
       count(DISTINCT short_term) AS access_cnts,
       count(*) AS page_views,
       page_views / access_users AS pv_per_user,
       access_day IN (FROM touched) AS refreshed
FROM facts
GROUP BY access_day
