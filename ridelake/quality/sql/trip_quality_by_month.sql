SELECT city_id, strftime(date, '%Y-%m') AS month, count(*) AS row_count,
       count(*) - count(trip_id) AS null_trip_ids,
       count(*) - count(passenger_type) AS null_passenger_types,
       count(*) - count(distance_travelled_km) AS null_distances,
       count(*) - count(fare_amount) AS null_fares,
       count(*) - count(passenger_rating) AS null_passenger_ratings,
       count(*) - count(driver_rating) AS null_driver_ratings,
       count(*) - count(DISTINCT trip_id) AS duplicate_trip_ids,
       null_trip_ids + null_passenger_types + null_distances + null_fares + null_passenger_ratings
           + null_driver_ratings + duplicate_trip_ids = 0 AS passed
FROM fact_trips
GROUP BY city_id, month
