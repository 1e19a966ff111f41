WITH lines AS (
    SELECT line_id, source_name, TRY_CAST(json_text AS JSON) AS body,
           body ->> '$._id."$oid"' AS doc_id
    FROM store_export
    WHERE json_type(body, '$._id."$oid"') = 'VARCHAR' AND doc_id SIMILAR TO '[0-9a-fA-F]{24}'
), members AS (
    SELECT line_id, source_name, doc_id, member.key AS name, member.value AS node,
           json_type(node) AS kind, node ->> '$' AS text, node ->> '$."$date"' AS instant,
           CASE WHEN json_type(node, '$."$date"."$numberLong"') = 'VARCHAR'
                THEN TRY_CAST(node ->> '$."$date"."$numberLong"' AS BIGINT) END AS millis
    FROM lines, json_each(body) member
), typed AS (
    SELECT line_id, source_name, doc_id,
           map_from_entries(list((name, text)) FILTER (kind = 'VARCHAR')) AS texts,
           map_from_entries(list((name, text = 'true')) FILTER (kind = 'BOOLEAN')) AS flags,
           map_from_entries(list((name, coalesce(
               timezone('UTC', epoch_ms(millis)),
               CASE WHEN instant SIMILAR TO '\d{4}-\d\d-\d\dT[0-9:.]+(Z|[+-]\d\d:\d\d)'
                    THEN TRY_CAST(instant AS TIMESTAMPTZ) END)))) AS times,
           min(TRY_CAST(text AS BIGINT)) FILTER (name = 'age' AND kind LIKE '%BIGINT') AS age,
           min(text) FILTER (name = 'details' AND kind = 'OBJECT') AS details
    FROM members GROUP BY ALL
), user_docs AS (
    SELECT doc_id, texts['user_id'] AS user_id, texts['email'] AS email, texts['gender'] AS gender,
           age, texts['country'] AS country, flags['credit_card'] AS credit_card,
           flags['membership'] AS membership, times['register_date'] AS register_date,
           times['last_updated'] AS last_updated
    FROM typed WHERE source_name = 'user'
), transaction_docs AS (
    SELECT doc_id, texts['user_id'] AS user_id, texts['short_term'] AS short_term,
           texts['long_term'] AS long_term, texts['access_day'] AS access_day,
           texts['action'] AS action, texts['device'] AS device, texts['user_agent'] AS user_agent,
           texts['source'] AS source, texts['ip'] AS ip, times['last_updated'] AS last_updated,
           details
    FROM typed WHERE source_name = 'transaction'
)
SELECT source_name, doc_id, user_id, last_updated,
       * EXCLUDE (source_name, doc_id, user_id, last_updated)
FROM (SELECT 'user' AS source_name, * FROM {{accepted_users}}
      UNION ALL BY NAME
      SELECT 'transaction' AS source_name, * FROM {{accepted_transactions}})
