-- Tracker ids and their member ids from the identity key-value table, as DuckDB SQL.
SELECT gio_id, prop_value AS value FROM identities WHERE prop_key = 'id_CRM_memberid'
