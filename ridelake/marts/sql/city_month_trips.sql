SELECT city_id, strftime(date, '%Y-%m') AS month, year(date) * 12 + month(date) AS month_index,
       count(*) AS trips, sum(coalesce(fare_amount, 0))::BIGINT AS revenue, avg(passenger_rating) AS rating
FROM fact_trips
WHERE city_id IS NOT NULL AND date IS NOT NULL
GROUP BY ALL
