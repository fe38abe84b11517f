WITH cleaned AS (
    SELECT * REPLACE (
        upper(trim(city_id, ' ')) AS city_id,
        CASE lower(trim(passenger_type, ' '))[:3] WHEN 'new' THEN 'new' WHEN 'rep' THEN 'repeated' END
            AS passenger_type,
        CASE WHEN passenger_rating BETWEEN 1 AND 10 THEN passenger_rating END AS passenger_rating,
        CASE WHEN driver_rating BETWEEN 1 AND 10 THEN driver_rating END AS driver_rating)
    FROM fact_trips
)
SELECT * FROM cleaned
WHERE trip_id IS NOT NULL AND date IN (SELECT date FROM dim_date) AND city_id IN (SELECT city_id FROM dim_city)
  AND coalesce(fare_amount, 0) >= 0 AND coalesce(distance_travelled_km, 0) >= 0
QUALIFY row_number() OVER (
    PARTITION BY trip_id
    ORDER BY fare_amount DESC NULLS LAST, date DESC, city_id DESC, passenger_type DESC NULLS LAST,
             distance_travelled_km DESC NULLS LAST, passenger_rating DESC NULLS LAST, driver_rating DESC NULLS LAST) = 1
