-- The rows of the four monthly tables that have a readable month.
SELECT table_name, city_id, date, strftime(date, '%Y-%m') AS month, load_timestamp
FROM (
    SELECT 'fact_passenger_summary' AS table_name, city_id, date, load_timestamp FROM ${typed_summary}
    UNION ALL SELECT 'dim_repeat_trip_distribution', city_id, date, load_timestamp FROM ${typed_buckets}
    UNION ALL SELECT 'monthly_target_trips', city_id, month, load_timestamp FROM monthly_target_trips
    UNION ALL SELECT 'monthly_target_new_passengers', city_id, date, load_timestamp FROM ${typed_passenger_targets}
)
WHERE date IS NOT NULL
