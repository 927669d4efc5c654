-- Traffic outside every campaign window per store and month, as DuckDB SQL.
SELECT upper(lego_store_code) AS store_code, strftime(date_id, '%Y-%m') AS month,
    count(DISTINCT date_id) AS days, sum(traffic) AS traffic
FROM ({traffic_daily}) WHERE sub_event_name IS NULL GROUP BY 1, 2
