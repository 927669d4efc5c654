-- Buyers and sales per month after joining, campaign members against others, as DuckDB SQL.
WITH record AS (
    SELECT member_detail_id, CAST(min(join_time) AT TIME ZONE 'UTC' AS DATE) AS join_day
    FROM members WHERE join_time IS NOT NULL GROUP BY 1
), cohort AS (
    SELECT r.*, strftime(join_day, '%Y-%m') AS join_month, if(EXISTS (
        FROM members m JOIN campaigns c ON upper(m.eff_reg_store) = upper(c.reg_store_code)
        WHERE m.member_detail_id = r.member_detail_id AND CAST(m.join_time AT TIME ZONE 'UTC' AS DATE) = join_day
            AND c.event_store_type = '内场' AND c.original_store_code IS NOT NULL AND join_day BETWEEN event_start_dt AND event_end_dt
    ), 'campaign', 'other') AS origin FROM record r
), sizes AS (
    SELECT join_month, origin, count(*) AS members FROM cohort GROUP BY ALL
), bought AS (
    SELECT c.*, o.sales_qty, o.order_rrp_amt, CAST(order_paid_time AT TIME ZONE 'UTC' AS DATE) AS paid_day
    FROM order_lines o JOIN cohort c ON TRY_CAST(trim(o.crm_member_id) AS BIGINT) = c.member_detail_id
    WHERE is_rrp_sales_type = 1 AND if_eff_order_tag AND paid_day >= join_day
)
SELECT join_month, origin, CAST(date_diff('month', join_day, paid_day) AS INTEGER) AS month_no, any_value(members) AS members,
    count(DISTINCT member_detail_id) FILTER (sales_qty > 0) AS buyers,
    CAST(sum(CASE WHEN sales_qty > 0 THEN order_rrp_amt ELSE 0 END) - sum(CASE WHEN sales_qty < 0 THEN abs(order_rrp_amt) ELSE 0 END) AS DECIMAL(38, 2)) AS sales,
    buyers / any_value(members) AS retention
FROM bought JOIN sizes USING (join_month, origin) GROUP BY ALL
