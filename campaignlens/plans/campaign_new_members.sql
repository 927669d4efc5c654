-- New-member cohort of the transaction report, as DuckDB SQL.
SELECT DISTINCT
    c.event_name, c.sub_event_name, c.wecom_tag, c.event_start_dt, c.event_end_dt,
    c.lego_store_code AS event_lego_store_code,
    c.original_store_code AS event_original_store_code,
    m.member_detail_id,
    CAST(m.join_time AS DATE) AS join_date,
    m.eff_reg_store
FROM members m
JOIN (SELECT * FROM campaigns WHERE event_store_type = '内场') c
    ON upper(m.eff_reg_store) = upper(c.reg_store_code)
    AND CAST(m.join_time AS DATE) >= c.event_start_dt
    AND CAST(m.join_time AS DATE) <= c.event_end_dt
WHERE c.original_store_code IS NOT NULL
