SELECT doc_id, coalesce(nullif(source_name, ''), 'unassigned') AS source_name, last_updated, body
FROM mixed_docs
