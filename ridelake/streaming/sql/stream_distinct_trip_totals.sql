SELECT city_id, date, count(*) AS trips, sum(coalesce(fare_amount, 0))::BIGINT AS revenue,
       sum(coalesce(distance_travelled_km, 0))::BIGINT AS distance_km
FROM (SELECT DISTINCT * FROM fact_trips)
GROUP BY ALL
