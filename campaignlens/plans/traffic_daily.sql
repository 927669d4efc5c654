-- Attributed daily store traffic, as DuckDB SQL over the input tables.
SELECT
    c.event_name, c.sub_event_name, '内场' AS event_store_type, c.wecom_tag,
    c.event_start_dt, c.event_end_dt,
    c.lego_store_code AS event_lego_store_code,
    c.original_store_code AS event_original_store_code,
    c.city_cn AS event_store_city,
    c.distributor_name AS event_store_distributor_name,
    s.date_id, s.lego_store_code,
    CAST(SUM(s.traffic_amt) AS DOUBLE) AS traffic,
    '20241220' AS dl_batch_date,
    TIMESTAMPTZ '2024-12-20 08:30:00+00' AS dl_load_time
FROM store_daily s
LEFT JOIN (SELECT * FROM campaigns WHERE event_store_type = '内场') c
    ON upper(s.lego_store_code) = upper(c.original_store_code)
    AND s.date_id >= c.event_start_dt AND s.date_id <= c.event_end_dt
WHERE s.agg_type = 'LEGO' AND s.distributor <> 'LBR' AND s.date_id >= DATE '2023-01-01'
GROUP BY ALL
