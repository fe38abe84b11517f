WITH trips AS (
    SELECT unnest(['fact_passenger_summary', 'dim_repeat_trip_distribution', 'monthly_target_trips',
                   'monthly_target_new_passengers']) AS table_name, city_id, month, trips
    FROM ${city_month_trips}
), feeds AS (
    SELECT table_name, city_id, month, count(*) AS feed_rows
    FROM ${monthly_feed_rows}
    WHERE city_id IS NOT NULL
    GROUP BY ALL
)
SELECT table_name, city_id, month, if(trips IS NULL, 'NO_TRIPS', 'NO_FEED') AS gap,
       coalesce(trips, feed_rows) AS row_count
FROM trips FULL JOIN feeds USING (table_name, city_id, month)
WHERE trips IS NULL OR feed_rows IS NULL
