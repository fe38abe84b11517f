WITH sums AS (
    SELECT city_id, strftime(date, '%Y-%m') AS month, sum(COLUMNS('^(new|repeat|total)_passengers$'))::BIGINT,
           sum(passengers)::BIGINT AS bucket_passengers,
           count(*) FILTER (starts_with(lower(passenger_type), 'new')) AS new_trips
    FROM (FROM ${typed_summary} UNION ALL BY NAME FROM ${typed_buckets} UNION ALL BY NAME FROM fact_trips)
    WHERE city_id IS NOT NULL AND date IS NOT NULL
    GROUP BY city_id, month
)
SELECT *, total_passengers - new_passengers - repeat_passengers AS total_gap,
       repeat_passengers - bucket_passengers AS bucket_gap, new_passengers - new_trips AS new_gap
FROM sums
