-- One record per member, earliest known join time first, as DuckDB SQL.
SELECT member_detail_id, join_time, eff_reg_store, versions FROM (
    SELECT *, row_number() OVER (PARTITION BY member_detail_id
              ORDER BY join_time ASC NULLS LAST, eff_reg_store ASC NULLS LAST) AS rn,
           count(DISTINCT (join_time, eff_reg_store)) OVER (PARTITION BY member_detail_id) AS versions
    FROM members) WHERE rn = 1
