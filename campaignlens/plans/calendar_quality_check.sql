-- Calendar rows that lose or double facts, per issue and sub-campaign venue, as DuckDB SQL.
WITH r AS (
    SELECT *, count(*) OVER (PARTITION BY event_name, sub_event_name, event_store_type, wecom_tag, event_start_dt, event_end_dt,
                             lego_store_code, original_store_code, reg_store_code, city_cn, distributor_name) AS copies
    FROM campaigns
), v AS (
    SELECT sub_event_name, count(*) AS versions FROM (SELECT DISTINCT * FROM campaigns WHERE event_store_type = '内场') GROUP BY 1
), flagged AS (
    SELECT r.*, unnest(list_filter([
        CASE WHEN event_start_dt IS NULL OR event_end_dt IS NULL OR event_end_dt < event_start_dt THEN 'bad_window' END,
        CASE WHEN copies > 1 THEN 'repeated_row' END,
        CASE WHEN regexp_matches(coalesce(lego_store_code, ''), '^\s|\s$') OR regexp_matches(coalesce(original_store_code, ''), '^\s|\s$')
               OR regexp_matches(coalesce(reg_store_code, ''), '^\s|\s$') THEN 'untrimmed_code' END,
        CASE WHEN coalesce(lego_store_code <> upper(lego_store_code), false) OR coalesce(original_store_code <> upper(original_store_code), false)
               OR coalesce(reg_store_code <> upper(reg_store_code), false) THEN 'lower_case_code' END,
        CASE WHEN event_store_type = '外场' AND (lego_store_code IS NULL OR original_store_code IS NULL) THEN 'offsite_no_codes' END,
        CASE WHEN event_store_type = '内场' AND v.versions > 1 THEN 'second_instore_row' END
    ], lambda x: x IS NOT NULL)) AS issue
    FROM r LEFT JOIN v USING (sub_event_name)
)
SELECT issue, event_name, sub_event_name, event_store_type, count(*) AS row_count FROM flagged GROUP BY 1, 2, 3, 4
