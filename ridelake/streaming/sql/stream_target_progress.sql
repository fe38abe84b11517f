WITH running AS (
    SELECT city_id, date, strftime(date, '%Y-%m') AS month,
           count(*) OVER (PARTITION BY city_id, strftime(date, '%Y-%m') ORDER BY date) AS so_far
    FROM fact_trips
    WHERE city_id IS NOT NULL AND date IS NOT NULL
)
SELECT city_id, month, count(*) AS trips, target_trips, count(*) / nullif(target_trips, 0) AS attainment,
       min(date) FILTER (so_far >= target_trips) AS reached_on
FROM running LEFT JOIN ${current_trip_targets} USING (city_id, month)
GROUP BY city_id, month, target_trips
