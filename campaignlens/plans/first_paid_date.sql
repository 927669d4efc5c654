-- First paid day per sub-campaign and effective buyer, both venues, as DuckDB SQL.
SELECT c.sub_event_name,
    CASE WHEN t.if_eff_order_tag IS TRUE THEN t.crm_member_id END AS crm_member_id,
    CAST(min(t.order_paid_time) AS DATE) AS initial_order_paid_time
FROM order_lines t
JOIN campaigns c
    ON upper(t.original_store_code) = upper(c.original_store_code)
    AND upper(t.lego_store_code) = upper(c.lego_store_code)
    AND t.date_id BETWEEN c.event_start_dt AND c.event_end_dt
WHERE t.is_rrp_sales_type = 1
GROUP BY 1, 2
