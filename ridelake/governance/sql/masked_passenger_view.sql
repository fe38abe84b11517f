WITH mart AS MATERIALIZED ${passenger_view}
SELECT 'MASKING_ADMIN' AS reader_role, * FROM mart
UNION ALL
SELECT 'ANALYST', * REPLACE (
    -1 AS total_passengers, -1 AS avg_passenger_rating, -1 AS avg_driver_rating,
    -1 AS new_pax_target_delta, -1 AS new_pax_target_attainment)
FROM mart
