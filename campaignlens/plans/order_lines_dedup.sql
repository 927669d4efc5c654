-- Order lines loaded more than once, as DuckDB SQL.
SELECT original_order_id, line_no, sku_code, sales_qty, date_id, count(*) AS copies
FROM order_lines GROUP BY original_order_id, crm_member_id, lego_store_code, original_store_code, date_id, order_paid_time, distributor_name, if_eff_order_tag, is_rrp_sales_type, sales_qty, order_rrp_amt, line_no, sku_code HAVING count(*) > 1
