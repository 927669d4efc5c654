-- Window sales against the equally long prior period per venue and sub-campaign, as DuckDB SQL.
WITH cal AS (
    SELECT '外场' AS venue, * FROM campaigns WHERE event_store_type = '外场'
    UNION ALL SELECT '内场', * FROM campaigns_legacy WHERE event_store_type = '内场'
), valid AS (
    SELECT *, row_number() OVER () AS rid, event_end_dt - event_start_dt + 1 AS len FROM cal
    WHERE event_start_dt IS NOT NULL AND event_end_dt IS NOT NULL AND event_start_dt <= event_end_dt
), per_row AS (
    SELECT v.venue, v.sub_event_name, v.rid, t.date_id >= v.event_start_dt AS in_window,
        sum(CASE WHEN t.sales_qty > 0 THEN t.order_rrp_amt ELSE 0 END)
          - sum(CASE WHEN t.sales_qty < 0 THEN abs(t.order_rrp_amt) ELSE 0 END) AS net
    FROM valid v JOIN order_lines t
        ON upper(t.lego_store_code) = upper(v.lego_store_code) AND upper(t.original_store_code) = upper(v.original_store_code)
        AND t.date_id BETWEEN v.event_start_dt - CAST(v.len AS INTEGER) AND v.event_end_dt
    WHERE t.is_rrp_sales_type = 1
    GROUP BY 1, 2, 3, 4
), agg AS (
    SELECT v.venue AS event_store_type, v.sub_event_name,
        CAST(if(count(pr.rid) FILTER (in_window) = 0, 0, sum(pr.net) FILTER (in_window)) AS DECIMAL(38,2)) AS window_sales,
        CAST(if(count(pr.rid) FILTER (NOT in_window) = 0, 0, sum(pr.net) FILTER (NOT in_window)) AS DECIMAL(38,2)) AS prior_sales
    FROM valid v LEFT JOIN per_row pr ON pr.rid = v.rid GROUP BY 1, 2
)
SELECT *, CASE WHEN prior_sales > 0 THEN window_sales::DOUBLE / prior_sales::DOUBLE - 1 END AS lift FROM agg
