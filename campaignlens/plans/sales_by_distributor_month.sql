-- Net list-price sales, pieces and orders per distributor and month, as DuckDB SQL.
SELECT distributor_name, strftime(date_id, '%Y-%m') AS month,
    CAST(coalesce(sum(CASE WHEN sales_qty > 0 THEN order_rrp_amt END), 0)
       - coalesce(sum(CASE WHEN sales_qty < 0 THEN abs(order_rrp_amt) END), 0) AS DECIMAL(38,2)) AS sales,
    CAST(coalesce(sum(sales_qty), 0) AS BIGINT) AS pieces,
    count(DISTINCT original_order_id) AS orders
FROM order_lines WHERE is_rrp_sales_type = 1 AND date_id IS NOT NULL GROUP BY 1, 2
