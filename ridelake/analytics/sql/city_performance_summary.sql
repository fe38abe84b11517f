WITH names AS (
    SELECT city_id, city_name FROM dim_city
    WHERE city_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY city_id
        ORDER BY load_timestamp DESC NULLS LAST, file_row_num DESC NULLS LAST, city_name DESC NULLS LAST) = 1
), totals AS (
    SELECT names.*, count(trip.city_id) AS trips, coalesce(sum(fare_amount), 0)::BIGINT AS revenue,
           avg(fare_amount) AS avg_fare, avg(distance_travelled_km) AS avg_distance_km,
           sum(fare_amount) FILTER (distance_travelled_km IS NOT NULL)
               / nullif(sum(distance_travelled_km) FILTER (fare_amount IS NOT NULL), 0) AS fare_per_km,
           avg(passenger_rating) AS avg_passenger_rating, avg(driver_rating) AS avg_driver_rating
    FROM names LEFT JOIN fact_trips trip ON trip.city_id = names.city_id
    GROUP BY ALL
)
SELECT *, trips / nullif(sum(trips) OVER (), 0) AS trip_share, rank() OVER (ORDER BY revenue DESC) AS revenue_rank
FROM totals
