-- Daily counts of tracked actions per event type, as DuckDB SQL.
SELECT CAST(to_timestamp(event_time) AS DATE) AS event_day, event_key, count(*) AS events, count(DISTINCT gio_id) AS trackers
FROM app_events GROUP BY 1, 2
