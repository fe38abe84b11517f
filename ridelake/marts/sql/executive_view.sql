WITH target_pairs AS (
    SELECT city_id, date, total_target_trips, target
    FROM (SELECT city_id, month AS date, total_target_trips FROM monthly_target_trips)
    FULL JOIN ${typed_passenger_targets} USING (city_id, date)
), monthly AS (
    SELECT city_id, strftime(date, '%Y-%m') AS month,
           sum(COLUMNS('^(new|repeat|total)_passengers$'))::BIGINT,
           sum(total_target_trips)::BIGINT AS total_target_trips,
           sum(target)::BIGINT AS target_new_passengers
    FROM (FROM target_pairs UNION ALL BY NAME FROM ${typed_summary})
    GROUP BY city_id, strftime(date, '%Y-%m')
), trips AS (
    SELECT *, fare_amount AS fare, distance_travelled_km AS km,
           starts_with(lower(passenger_type), 'new') AS is_new,
           starts_with(lower(passenger_type), 'rep') AS is_repeated
    FROM fact_trips JOIN dim_date USING (date) JOIN dim_city USING (city_id)
), kpis AS (
    SELECT city_id, city_name, strftime(start_of_month, '%Y-%m') AS month, month_name, start_of_month,
           count(*) AS total_trips,
           sum(fare)::BIGINT AS total_revenue,
           sum(km)::BIGINT AS total_distance_km,
           avg(passenger_rating) AS avg_passenger_rating,
           avg(driver_rating) AS avg_driver_rating,
           sum(if(is_new, km, 0))::BIGINT AS distance_km_new,
           sum(if(is_repeated, km, 0))::BIGINT AS distance_km_repeated,
           sum(if(is_new, fare, 0))::BIGINT AS revenue_new,
           sum(if(is_repeated, fare, 0))::BIGINT AS revenue_repeated,
           count(*) FILTER (is_new) AS trips_new,
           count(*) FILTER (is_repeated) AS trips_repeated,
           sum(if(day_type = 'Weekday', fare, 0))::BIGINT AS revenue_weekday,
           sum(if(day_type = 'Weekend', fare, 0))::BIGINT AS revenue_weekend,
           count(*) FILTER (day_type = 'Weekday') AS trips_weekday,
           count(*) FILTER (day_type = 'Weekend') AS trips_weekend,
           day_type
    FROM trips
    GROUP BY city_id, city_name, start_of_month, month_name, day_type
)
SELECT *,
       revenue_new / nullif(distance_km_new, 0) AS avg_fare_per_km_new,
       revenue_repeated / nullif(distance_km_repeated, 0) AS avg_fare_per_km_repeat
FROM kpis LEFT JOIN monthly USING (city_id, month)
