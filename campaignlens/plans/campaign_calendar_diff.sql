-- Calendar tuples present in only one of the current and legacy calendars, as DuckDB SQL.
WITH cur AS (SELECT event_store_type, sub_event_name, event_start_dt, event_end_dt, lego_store_code, original_store_code, count(*) AS row_count
             FROM campaigns GROUP BY ALL),
     leg AS (SELECT event_store_type, sub_event_name, event_start_dt, event_end_dt, lego_store_code, original_store_code, count(*) AS row_count
             FROM campaigns_legacy GROUP BY ALL)
SELECT 'current_only' AS side, * FROM cur WHERE NOT EXISTS (
    SELECT 1 FROM leg WHERE leg.event_store_type IS NOT DISTINCT FROM cur.event_store_type AND leg.sub_event_name IS NOT DISTINCT FROM cur.sub_event_name
      AND leg.event_start_dt IS NOT DISTINCT FROM cur.event_start_dt AND leg.event_end_dt IS NOT DISTINCT FROM cur.event_end_dt
      AND leg.lego_store_code IS NOT DISTINCT FROM cur.lego_store_code AND leg.original_store_code IS NOT DISTINCT FROM cur.original_store_code)
UNION ALL
SELECT 'legacy_only', * FROM leg WHERE NOT EXISTS (
    SELECT 1 FROM cur WHERE leg.event_store_type IS NOT DISTINCT FROM cur.event_store_type AND leg.sub_event_name IS NOT DISTINCT FROM cur.sub_event_name
      AND leg.event_start_dt IS NOT DISTINCT FROM cur.event_start_dt AND leg.event_end_dt IS NOT DISTINCT FROM cur.event_end_dt
      AND leg.lego_store_code IS NOT DISTINCT FROM cur.lego_store_code AND leg.original_store_code IS NOT DISTINCT FROM cur.original_store_code)
