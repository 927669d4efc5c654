-- Attributed traffic by city, distributor and month with subtotals, as DuckDB SQL.
WITH t AS (SELECT *, strftime(date_id, '%Y-%m') AS month FROM ({traffic_daily}) WHERE sub_event_name IS NOT NULL)
SELECT CASE grouping(event_store_city, event_store_distributor_name, month)
           WHEN 0 THEN 'city_distributor_month' WHEN 2 THEN 'city_month' WHEN 6 THEN 'month' ELSE 'total' END AS level,
    event_store_city, event_store_distributor_name, month, sum(traffic) AS traffic,
    count(DISTINCT (lego_store_code, date_id)) AS store_days
FROM t
GROUP BY GROUPING SETS ((event_store_city, event_store_distributor_name, month), (event_store_city, month), (month), ())
