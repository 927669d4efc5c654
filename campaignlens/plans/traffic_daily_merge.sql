-- The traffic table after day-by-day merges equals the full report without audit columns, as DuckDB SQL.
SELECT * EXCLUDE (dl_batch_date, dl_load_time) FROM ({traffic_daily})
