-- Distinct tracked events with first arrival and copy count, as DuckDB SQL.
SELECT event_key, event_time, gio_id, attributes, min(ingest_time) AS first_ingest_time, count(*) AS copies
FROM app_events GROUP BY 1, 2, 3, 4
