WITH missed AS (
    SELECT city_id, month, coalesce(trips, 0) AS actual, target_trips AS target,
           month_index - row_number() OVER (PARTITION BY city_id ORDER BY month_index) AS streak
    FROM ${current_trip_targets} LEFT JOIN ${city_month_trips} USING (city_id, month, month_index)
    WHERE coalesce(trips, 0) < target_trips
)
SELECT city_id, min(month) AS first_month, max(month) AS last_month, count(*)::INTEGER AS months,
       sum(actual)::BIGINT AS trips, sum(target)::BIGINT AS target_trips, sum(target - actual)::BIGINT AS shortfall
FROM missed
GROUP BY city_id, streak
HAVING count(*) >= 3
