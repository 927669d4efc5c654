-- Visitors of in-store sub-campaigns beyond the store's usual on the same weekday, as DuckDB SQL.
WITH days AS (
    SELECT upper(lego_store_code) AS store_code, date_id, sum(traffic_amt) AS traffic FROM store_daily
    WHERE agg_type = 'LEGO' AND distributor <> 'LBR' AND date_id >= DATE '2023-01-01'
    GROUP BY ALL HAVING sum(traffic_amt) IS NOT NULL
), instore AS (
    SELECT DISTINCT sub_event_name, upper(original_store_code) AS store_code, event_start_dt, event_end_dt
    FROM campaigns WHERE event_store_type = '内场'
), usual AS (
    SELECT store_code, isodow(date_id) AS weekday, avg(traffic) AS usual FROM days
    WHERE NOT EXISTS (FROM instore i WHERE i.store_code = days.store_code AND days.date_id BETWEEN event_start_dt AND event_end_dt)
    GROUP BY ALL
), campaign_days AS (
    SELECT DISTINCT sub_event_name, store_code, date_id, traffic
    FROM days JOIN instore USING (store_code) WHERE date_id BETWEEN event_start_dt AND event_end_dt
)
SELECT sub_event_name, c.store_code, count(usual) AS days,
    CAST(sum(traffic) FILTER (usual IS NOT NULL) AS DOUBLE) AS traffic, sum(usual) AS expected,
    CASE WHEN sum(usual) <> 0 THEN sum(traffic) FILTER (usual IS NOT NULL) / sum(usual) - 1 END AS uplift
FROM campaign_days c LEFT JOIN usual u ON u.store_code = c.store_code AND u.weekday = isodow(date_id)
GROUP BY ALL
