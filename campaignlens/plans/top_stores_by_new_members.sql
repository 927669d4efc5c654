-- Registration stores with the most campaign new members, as DuckDB SQL.
SELECT CAST(row_number() OVER (ORDER BY new_members DESC, store_code) AS INTEGER) AS rank_no, store_code, new_members
FROM (SELECT upper(eff_reg_store) AS store_code, count(DISTINCT member_detail_id) AS new_members
      FROM ({campaign_new_members}) WHERE eff_reg_store IS NOT NULL GROUP BY 1)
ORDER BY rank_no LIMIT 10
