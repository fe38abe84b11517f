WITH lineage AS (
    SELECT 'dim_city' AS table_name, source_file, file_row_num, load_timestamp FROM dim_city
    UNION ALL SELECT 'fact_passenger_summary', source_file, file_row_num, load_timestamp FROM fact_passenger_summary
    UNION ALL SELECT 'monthly_target_trips', source_file, file_row_num, load_timestamp FROM monthly_target_trips
    UNION ALL SELECT 'dim_repeat_trip_distribution', source_file, file_row_num, load_timestamp
    FROM dim_repeat_trip_distribution
    UNION ALL SELECT 'monthly_target_new_passengers', source_file, file_row_num, load_timestamp
    FROM monthly_target_new_passengers
    UNION ALL SELECT 'city_target_passenger_rating', source_file, file_row_num, load_timestamp
    FROM city_target_passenger_rating
)
SELECT table_name, source_file, count(*) AS row_count, count(DISTINCT load_timestamp) AS loads,
       min(load_timestamp) AS first_load, max(load_timestamp) AS last_load,
       count(DISTINCT file_row_num) FILTER (file_row_num >= 1) AS records,
       count(*) FILTER (file_row_num >= 1) - records AS repeated_rows,
       greatest(max(file_row_num), 0) - records AS missing_records
FROM lineage
GROUP BY table_name, source_file
