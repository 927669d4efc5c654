-- One current channel per chat contact, as DuckDB SQL.
SELECT union_id, wecom_channel_source, external_user_id, updated_at, tag_rows FROM (
    SELECT *, row_number() OVER (PARTITION BY union_id
              ORDER BY updated_at DESC, (wecom_channel_source IS NOT NULL) DESC, wecom_channel_source DESC, external_user_id DESC) AS rn,
           count(DISTINCT wecom_channel_source) OVER (PARTITION BY union_id)
           + max(CASE WHEN wecom_channel_source IS NULL THEN 1 ELSE 0 END) OVER (PARTITION BY union_id) AS tag_rows
    FROM contact_tags) WHERE rn = 1
