-- Sub-campaign pairs sharing days at one store and venue, as DuckDB SQL.
WITH v AS (SELECT DISTINCT event_store_type, upper(original_store_code) AS store_code, sub_event_name, event_start_dt, event_end_dt
           FROM campaigns WHERE event_start_dt IS NOT NULL AND event_end_dt IS NOT NULL
             AND event_start_dt <= event_end_dt AND original_store_code IS NOT NULL)
SELECT a.event_store_type, a.store_code, a.sub_event_name AS sub_event_a, b.sub_event_name AS sub_event_b,
    CAST(max(least(a.event_end_dt, b.event_end_dt) - greatest(a.event_start_dt, b.event_start_dt) + 1) AS BIGINT) AS overlap_days
FROM v a JOIN v b ON a.event_store_type = b.event_store_type AND a.store_code = b.store_code
    AND a.sub_event_name < b.sub_event_name
    AND a.event_start_dt <= b.event_end_dt AND b.event_start_dt <= a.event_end_dt
GROUP BY 1, 2, 3, 4
