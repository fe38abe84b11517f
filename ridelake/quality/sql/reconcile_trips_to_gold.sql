WITH matches AS (
    SELECT date, coalesce(fare_amount, 0) AS fare,
           (SELECT count(*) FROM dim_date d WHERE d.date = trip.date) AS days,
           (SELECT count(*) FROM dim_city c WHERE c.city_id = trip.city_id) AS cities
    FROM fact_trips trip
), weighed AS (SELECT *, days * cities AS weight FROM matches)
SELECT strftime(date, '%Y-%m') AS month, count(*) AS bronze_trips,
       count(*) FILTER (days = 0) AS no_calendar_trips, count(*) FILTER (days > 0 AND weight = 0) AS no_city_trips,
       sum(greatest(weight - 1, 0))::BIGINT AS extra_trips, sum(weight)::BIGINT AS gold_trips,
       sum(fare)::BIGINT AS bronze_revenue, sum(fare * weight)::BIGINT AS gold_revenue
FROM weighed
GROUP BY ALL
