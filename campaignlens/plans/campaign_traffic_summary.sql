-- Traffic over each in-store sub-campaign window at its store, as DuckDB SQL.
SELECT sub_event_name, event_start_dt, event_end_dt, event_original_store_code, sum(traffic) AS traffic,
    count(DISTINCT CASE WHEN traffic IS NOT NULL THEN date_id END) AS days_with_traffic,
    CAST(event_end_dt - event_start_dt + 1 AS BIGINT) AS window_days,
    CASE WHEN count(DISTINCT CASE WHEN traffic IS NOT NULL THEN date_id END) > 0
         THEN sum(traffic) / count(DISTINCT CASE WHEN traffic IS NOT NULL THEN date_id END) END AS avg_daily_traffic
FROM ({traffic_daily}) WHERE sub_event_name IS NOT NULL GROUP BY 1, 2, 3, 4
