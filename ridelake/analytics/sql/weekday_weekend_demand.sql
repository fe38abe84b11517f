WITH days AS (
    SELECT DISTINCT date, strftime(date, '%Y-%m') AS month, day_type = 'Weekend' AS weekend
    FROM dim_date
    WHERE day_type IN ('Weekday', 'Weekend')
), demand AS (
    SELECT city_id, month, count(*) FILTER (NOT weekend) AS weekday_trips, count(*) FILTER (weekend) AS weekend_trips,
           coalesce(sum(fare_amount) FILTER (NOT weekend), 0)::BIGINT AS weekday_revenue,
           coalesce(sum(fare_amount) FILTER (weekend), 0)::BIGINT AS weekend_revenue
    FROM fact_trips JOIN days USING (date)
    WHERE city_id IS NOT NULL
    GROUP BY ALL
), lengths AS (
    SELECT month, (count(*) FILTER (NOT weekend))::INTEGER AS weekday_days,
           (count(*) FILTER (weekend))::INTEGER AS weekend_days
    FROM days
    GROUP BY ALL
)
SELECT *, (weekend_trips / nullif(weekend_days, 0)) / nullif(weekday_trips / nullif(weekday_days, 0), 0) AS weekend_lift
FROM demand JOIN lengths USING (month)
