-- Fact store codes that meet a calendar code only after case folding or trimming, as DuckDB SQL.
WITH codes AS (
    SELECT DISTINCT code FROM (
        SELECT lego_store_code AS code FROM campaigns UNION ALL SELECT original_store_code FROM campaigns
        UNION ALL SELECT reg_store_code FROM campaigns) WHERE code IS NOT NULL
), src AS (
    SELECT 'order_lines.lego_store_code' AS source, lego_store_code AS raw_code FROM order_lines
    UNION ALL SELECT 'order_lines.original_store_code', original_store_code FROM order_lines
    UNION ALL SELECT 'store_daily.lego_store_code', lego_store_code FROM store_daily
    UNION ALL SELECT 'members.eff_reg_store', eff_reg_store FROM members
    UNION ALL SELECT 'app_events.store_codes', json_extract_string(CASE WHEN json_valid(attributes) AND json_type(CASE WHEN json_valid(attributes) THEN attributes END) = 'OBJECT' THEN attributes END, '$.store_codes')
        FROM app_events WHERE event_key = 'external_user_add'
), raw AS (
    SELECT source, raw_code, count(*) AS row_count FROM src WHERE raw_code IS NOT NULL GROUP BY 1, 2
), inexact AS (
    SELECT * FROM raw WHERE raw_code NOT IN (SELECT code FROM codes)
), by_case AS (
    SELECT i.source, i.raw_code, min(c.code) AS calendar_code, 'case' AS fix, i.row_count
    FROM inexact i JOIN codes c ON upper(i.raw_code) = upper(c.code) GROUP BY i.source, i.raw_code, i.row_count
), by_trim AS (
    SELECT i.source, i.raw_code, min(c.code) AS calendar_code, 'trim' AS fix, i.row_count
    FROM inexact i JOIN codes c
        ON upper(regexp_replace(i.raw_code, '^\s+|\s+$', '', 'g')) = upper(regexp_replace(c.code, '^\s+|\s+$', '', 'g'))
    WHERE NOT EXISTS (SELECT 1 FROM by_case b WHERE b.source = i.source AND b.raw_code = i.raw_code)
    GROUP BY i.source, i.raw_code, i.row_count
)
SELECT * FROM by_case UNION ALL SELECT * FROM by_trim
