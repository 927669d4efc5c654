-- Failing order lines per load check, as DuckDB SQL.
WITH t AS (SELECT *, row_number() OVER (PARTITION BY original_order_id, crm_member_id, lego_store_code, original_store_code, date_id,
                 order_paid_time, distributor_name, if_eff_order_tag, is_rrp_sales_type, sales_qty, order_rrp_amt, line_no, sku_code) AS copy_no
           FROM order_lines),
c AS (
    SELECT 'null_date_id' AS check_name, count(*) FILTER (WHERE date_id IS NULL) AS failing_rows FROM t
    UNION ALL SELECT 'null_sales_qty', count(*) FILTER (WHERE sales_qty IS NULL) FROM t
    UNION ALL SELECT 'null_amount', count(*) FILTER (WHERE order_rrp_amt IS NULL) FROM t
    UNION ALL SELECT 'null_eff_tag', count(*) FILTER (WHERE if_eff_order_tag IS NULL) FROM t
    UNION ALL SELECT 'member_id_not_integer', count(*) FILTER (WHERE crm_member_id IS NOT NULL AND NOT regexp_full_match(trim(crm_member_id), '[0-9]+')) FROM t
    UNION ALL SELECT 'lower_case_code', count(*) FILTER (WHERE lego_store_code <> upper(lego_store_code) OR original_store_code <> upper(original_store_code)) FROM t
    UNION ALL SELECT 'repeated_row', count(*) FILTER (WHERE copy_no > 1) FROM t
    UNION ALL SELECT 'return_positive_amount', count(*) FILTER (WHERE sales_qty < 0 AND order_rrp_amt > 0) FROM t
)
SELECT check_name, CAST(failing_rows AS BIGINT) AS failing_rows FROM c
