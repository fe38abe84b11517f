WITH columns AS MATERIALIZED (SELECT *, table_name || '.' || column_name AS name FROM ${bronze_columns})
SELECT 'null' AS check_type, table_name, column_name, null_count AS observed, 0::BIGINT AS threshold,
       null_count = 0 AS passed
FROM columns
WHERE name IN ('fact_trips.city_id', 'fact_trips.date', 'dim_date.date', 'dim_date.start_of_month',
               'fact_passenger_summary.city_id', 'fact_passenger_summary.month')
UNION ALL
SELECT 'unique', table_name, column_name, row_count - distinct_count, 0, row_count = distinct_count
FROM columns
WHERE name IN ('fact_trips.city_id', 'fact_trips.trip_id', 'dim_date.date', 'dim_city.city_id')
UNION ALL
SELECT 'count', table_name, NULL, row_count, 1, row_count >= 1 FROM columns WHERE ordinal = 1
