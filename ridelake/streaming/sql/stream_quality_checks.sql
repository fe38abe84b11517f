WITH columns AS MATERIALIZED (SELECT * FROM ${bronze_columns} WHERE table_name = 'fact_trips')
SELECT 'null' AS check_type, column_name, null_count AS observed, 0::BIGINT AS threshold, null_count = 0 AS passed
FROM columns
UNION ALL
SELECT 'unique', column_name, row_count - distinct_count, 0, row_count = distinct_count
FROM columns
WHERE column_name IN ('trip_id', 'city_id')
UNION ALL
SELECT 'count', NULL, count(*), 1, count(*) >= 1 FROM fact_trips
