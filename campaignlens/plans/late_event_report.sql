-- Arrival lateness of tracked events per UTC arrival day, as DuckDB SQL.
SELECT CAST(ingest_time AS DATE) AS ingest_day, count(*) AS row_count,
    count(*) FILTER (WHERE lag > 3600) AS late_1h, count(*) FILTER (WHERE lag > 86400) AS late_1d,
    count(*) FILTER (WHERE lag > 259200) AS late_3d, count(*) FILTER (WHERE lag < 0) AS early,
    CAST(max(lag) AS BIGINT) AS max_lag_seconds
FROM (SELECT ingest_time, epoch(ingest_time)::BIGINT - event_time AS lag FROM app_events WHERE event_time IS NOT NULL)
GROUP BY 1
