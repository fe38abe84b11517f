SELECT city_id, distance_travelled_km // 10 * 10 AS band_km,
       CASE lower(passenger_type)[:3] WHEN 'new' THEN 'new' WHEN 'rep' THEN 'repeated' ELSE 'other' END
           AS passenger_class,
       count(*) AS trips, sum(fare_amount)::BIGINT AS revenue,
       sum(fare_amount) / sum(distance_travelled_km) AS fare_per_km,
       avg(passenger_rating) AS avg_passenger_rating, avg(driver_rating) AS avg_driver_rating,
       fare_per_km / nullif(sum(sum(fare_amount)) OVER band / sum(sum(distance_travelled_km)) OVER band, 0)
           AS fare_index
FROM fact_trips
WHERE city_id IS NOT NULL AND fare_amount IS NOT NULL AND distance_travelled_km > 0
GROUP BY city_id, band_km, passenger_class
WINDOW band AS (PARTITION BY city_id, band_km)
