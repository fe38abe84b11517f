WITH usable AS (
    SELECT city_id, split_part(trip_count, '-', 1) AS label, passengers AS counted,
           unnest(range(2, 11))::INTEGER AS trips_per_passenger
    FROM ${typed_buckets}
    WHERE city_id IS NOT NULL AND regexp_full_match(trip_count, '([2-9]|10)-Trips') AND passengers >= 0
)
SELECT city_id, trips_per_passenger, sum(if(label::INTEGER = trips_per_passenger, counted, 0))::BIGINT AS passengers,
       passengers / nullif(sum(counted), 0) AS bucket_share,
       sum(if(label::INTEGER >= trips_per_passenger, counted, 0)) / nullif(sum(counted), 0) AS share_at_least
FROM usable
GROUP BY city_id, trips_per_passenger
