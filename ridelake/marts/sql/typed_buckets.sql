SELECT city_id, trip_count, repeat_passenger_count,
       try_cast(regexp_extract(month, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS date,
       try_cast(regexp_extract(repeat_passenger_count, '^ *([+-]?\d{1,18}) *$', 1) AS BIGINT) AS passengers,
       load_timestamp
FROM dim_repeat_trip_distribution
