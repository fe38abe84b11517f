WITH monthly AS (
    SELECT city_id, date_trunc('month', date)::TIMESTAMP AS month, count(*) AS counted
    FROM fact_trips
    WHERE city_id IS NOT NULL AND date IN (SELECT date FROM dim_date)
    GROUP BY ALL
), spans AS (
    SELECT city_id, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month
    FROM monthly
    GROUP BY city_id
)
SELECT city_id, count(*)::INTEGER AS months,
       strftime(first(month ORDER BY trips DESC, month), '%Y-%m') AS peak_month, max(trips) AS peak_trips,
       strftime(first(month ORDER BY trips, month), '%Y-%m') AS low_month, min(trips) AS low_trips,
       max(trips) / avg(trips) AS peak_to_mean
FROM (SELECT city_id, month, coalesce(counted, 0) AS trips FROM spans LEFT JOIN monthly USING (city_id, month))
GROUP BY city_id
