WITH mart AS MATERIALIZED ${executive_view}
SELECT 'ACCOUNTADMIN' AS reader_role, * FROM mart
UNION ALL
SELECT 'ANALYST', * REPLACE (
    -1 AS total_revenue, -1 AS total_distance_km, -1 AS revenue_new, -1 AS revenue_repeated,
    -1 AS revenue_weekday, -1 AS revenue_weekend, -1 AS avg_fare_per_km_new, -1 AS avg_fare_per_km_repeat)
FROM mart
