SELECT grouping(city_id, month, day_type)::INTEGER AS rollup_level, city_id, month, day_type, count(*) AS trips,
       sum(fare_amount)::BIGINT AS revenue, sum(distance_travelled_km)::BIGINT AS distance_km,
       avg(passenger_rating) AS avg_passenger_rating, count(DISTINCT city_id) AS cities
FROM (SELECT *, strftime(start_of_month, '%Y-%m') AS month
      FROM fact_trips JOIN dim_date USING (date) JOIN dim_city USING (city_id))
GROUP BY CUBE (city_id, month, day_type)
HAVING count(*) > 0
