WITH keyed(table_name, key, other_values) AS (
    SELECT 'fact_trips', [trip_id], [date::VARCHAR, city_id, passenger_type, distance_travelled_km::VARCHAR,
                                     fare_amount::VARCHAR, passenger_rating::VARCHAR, driver_rating::VARCHAR]
    FROM fact_trips
    UNION ALL SELECT 'dim_date', [date::VARCHAR], [start_of_month::VARCHAR, month_name, day_type] FROM dim_date
    UNION ALL SELECT 'dim_city', [city_id], [city_name] FROM dim_city
    UNION ALL SELECT 'city_target_passenger_rating', [city_id], [target_avg_passenger_rating]
    FROM city_target_passenger_rating
    UNION ALL SELECT 'fact_passenger_summary', [city_id, month], [new_passengers, repeat_passenger, total_passengers]
    FROM fact_passenger_summary
    UNION ALL SELECT 'monthly_target_trips', [city_id, month::VARCHAR], [total_target_trips::VARCHAR]
    FROM monthly_target_trips
    UNION ALL SELECT 'monthly_target_new_passengers', [city_id, month], [target_new_passengers]
    FROM monthly_target_new_passengers
    UNION ALL SELECT 'dim_repeat_trip_distribution', [city_id, month, trip_count], [repeat_passenger_count]
    FROM dim_repeat_trip_distribution
)
SELECT table_name, key[1] AS key_1, key[2] AS key_2, key[3] AS key_3,
       count(*) AS row_count, count(DISTINCT other_values) AS versions
FROM keyed
WHERE list_count(key) = len(key)
GROUP BY ALL
HAVING count(*) > 1
