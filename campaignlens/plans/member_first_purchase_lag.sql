-- Days from joining in a sub-campaign to the first effective purchase in it, as DuckDB SQL.
WITH c AS (SELECT DISTINCT sub_event_name, member_detail_id, join_date FROM ({campaign_new_members}))
SELECT c.sub_event_name, c.member_detail_id, c.join_date, min(f.initial_order_paid_time) AS first_paid_day,
    CAST(min(f.initial_order_paid_time) - c.join_date AS INTEGER) AS lag_days
FROM c LEFT JOIN ({first_paid_date}) f
    ON f.sub_event_name = c.sub_event_name AND TRY_CAST(f.crm_member_id AS BIGINT) = c.member_detail_id
GROUP BY 1, 2, 3
