-- Tracker ids with several member ids or several chat ids, as DuckDB SQL.
SELECT gio_id,
    count(DISTINCT CASE WHEN prop_key = 'id_CRM_memberid' THEN TRY_CAST(prop_value AS BIGINT) END) AS member_ids,
    count(DISTINCT CASE WHEN prop_key = 'id_WMP_unionid' THEN prop_value END) AS union_ids,
    count(*) AS row_count
FROM identities GROUP BY gio_id
HAVING count(DISTINCT CASE WHEN prop_key = 'id_CRM_memberid' THEN TRY_CAST(prop_value AS BIGINT) END) > 1
    OR count(DISTINCT CASE WHEN prop_key = 'id_WMP_unionid' THEN prop_value END) > 1
