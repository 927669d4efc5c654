-- Return lines booked in each sub-campaign at its venues, as DuckDB SQL.
WITH pairs AS (
    SELECT '外场' AS event_store_type, c.sub_event_name, t.sales_qty, t.order_rrp_amt
    FROM order_lines t JOIN (SELECT * FROM campaigns WHERE event_store_type = '外场') c
        ON upper(t.lego_store_code) = upper(c.lego_store_code) AND upper(t.original_store_code) = upper(c.original_store_code)
        AND t.date_id BETWEEN c.event_start_dt AND c.event_end_dt
    WHERE t.is_rrp_sales_type = 1 AND t.sales_qty < 0
    UNION ALL
    SELECT '内场', c.sub_event_name, t.sales_qty, t.order_rrp_amt
    FROM order_lines t JOIN (SELECT * FROM campaigns_legacy WHERE event_store_type = '内场') c
        ON upper(t.lego_store_code) = upper(c.lego_store_code) AND upper(t.original_store_code) = upper(c.original_store_code)
        AND t.date_id BETWEEN c.event_start_dt AND c.event_end_dt
    WHERE t.is_rrp_sales_type = 1 AND t.sales_qty < 0
)
SELECT event_store_type, sub_event_name, count(*) AS return_lines, CAST(sum(-sales_qty) AS BIGINT) AS returned_pieces,
    CAST(sum(abs(order_rrp_amt)) AS DECIMAL(38,2)) AS returned_amount
FROM pairs GROUP BY 1, 2
