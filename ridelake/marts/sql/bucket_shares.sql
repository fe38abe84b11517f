SELECT city_id, strftime(date, '%Y-%m') AS month, trip_count AS trips_bucket, repeat_passenger_count,
       passengers / nullif(sum(passengers) OVER city_month, 0) AS bucket_share
FROM ${typed_buckets}
WINDOW city_month AS (PARTITION BY city_id, date_trunc('month', date))
