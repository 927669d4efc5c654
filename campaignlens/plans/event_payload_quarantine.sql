-- Contact-add and registration events with unusable payloads, as DuckDB SQL.
SELECT event_key, event_time, gio_id, attributes, ingest_time,
    CASE WHEN attributes IS NULL THEN 'null_payload' ELSE 'invalid_json' END AS reason
FROM app_events
WHERE event_key IN ('external_user_add', 'registerSuccess')
  AND (attributes IS NULL OR NOT json_valid(attributes)
       OR (CASE WHEN json_valid(attributes) THEN json_type(attributes) END) <> 'OBJECT')
