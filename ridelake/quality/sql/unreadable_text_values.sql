WITH cells AS (
    SELECT 'fact_passenger_summary' AS table_name, *
    FROM fact_passenger_summary
         UNPIVOT (raw_value FOR column_name IN (month, new_passengers, repeat_passenger, total_passengers))
    UNION ALL BY NAME
    SELECT 'dim_repeat_trip_distribution' AS table_name, *
    FROM dim_repeat_trip_distribution UNPIVOT (raw_value FOR column_name IN (month, repeat_passenger_count))
    UNION ALL BY NAME
    SELECT 'monthly_target_new_passengers' AS table_name, *
    FROM monthly_target_new_passengers UNPIVOT (raw_value FOR column_name IN (month, target_new_passengers))
    UNION ALL BY NAME
    SELECT 'city_target_passenger_rating' AS table_name, *
    FROM city_target_passenger_rating UNPIVOT (raw_value FOR column_name IN (target_avg_passenger_rating))
)
SELECT table_name, column_name, raw_value, count(*) AS row_count, count(DISTINCT source_file) AS files,
       min(load_timestamp) AS first_loaded
FROM cells
WHERE CASE column_name
    WHEN 'month' THEN try_cast(regexp_extract(raw_value, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) IS NULL
    WHEN 'target_avg_passenger_rating' THEN NOT regexp_full_match(raw_value, ' *[+-]?\d{1,18}(\.\d+)? *')
    ELSE NOT regexp_full_match(raw_value, ' *[+-]?\d{1,18} *') END
GROUP BY ALL
