SELECT * REPLACE (
    -1::BIGINT AS total_revenue, -1::BIGINT AS revenue_new, -1::BIGINT AS revenue_repeated,
    -1::BIGINT AS revenue_weekday, -1::BIGINT AS revenue_weekend,
    -1::DOUBLE AS avg_fare_per_km_new, -1::DOUBLE AS avg_fare_per_km_repeat)
FROM ${city_view}
