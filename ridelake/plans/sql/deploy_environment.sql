WITH bronze AS MATERIALIZED (
    SELECT table_name, row_count, max(ordinal) AS column_count FROM ${bronze_columns} GROUP BY ALL
)
SELECT 'bronze' AS layer, table_name, row_count, column_count, 0 AS tagged_columns FROM bronze
UNION ALL SELECT 'silver', table_name || '_dynamic', row_count, column_count, 0 FROM bronze
UNION ALL SELECT 'audit', 'table_load_metadata', 0, 12, 0
UNION ALL SELECT 'audit', 'file_load_metadata', 0, 13, 0
UNION ALL SELECT 'audit', 'process_log', 0, 12, 0
UNION ALL SELECT 'gold', 'executive_view', count(*), 28, 8 FROM ${executive_view}
UNION ALL SELECT 'gold', 'city_view', count(*), 31, 7 FROM ${city_view}
UNION ALL SELECT 'gold', 'passenger_view', count(*), 15, 7 FROM ${passenger_view}
