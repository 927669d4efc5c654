-- First effective purchase of each campaign new member after the sub-campaign ends, as DuckDB SQL.
WITH c AS (SELECT DISTINCT sub_event_name, member_detail_id, event_end_dt FROM ({campaign_new_members})),
     b AS (SELECT DISTINCT TRY_CAST(crm_member_id AS BIGINT) AS mid, CAST(order_paid_time AS DATE) AS paid_day
           FROM order_lines WHERE sales_qty > 0 AND is_rrp_sales_type = 1 AND if_eff_order_tag IS TRUE)
SELECT c.sub_event_name, c.member_detail_id, c.event_end_dt, min(b.paid_day) AS next_paid_day,
    CAST(min(b.paid_day) - c.event_end_dt AS INTEGER) AS days_after
FROM c LEFT JOIN b ON b.mid = c.member_detail_id AND b.paid_day > c.event_end_dt
GROUP BY 1, 2, 3
