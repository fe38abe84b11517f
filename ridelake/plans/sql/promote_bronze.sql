WITH sources(table_name, row_count, distinct_rows) AS (
    SELECT 'fact_trips', count(*), count(DISTINCT whole)
    FROM fact_trips whole
    UNION ALL SELECT 'dim_date', count(*), count(DISTINCT whole)
    FROM dim_date whole
    UNION ALL SELECT 'dim_city', count(*), count(DISTINCT whole)
    FROM dim_city whole
    UNION ALL SELECT 'fact_passenger_summary', count(*), count(DISTINCT whole)
    FROM fact_passenger_summary whole
    UNION ALL SELECT 'dim_repeat_trip_distribution', count(*), count(DISTINCT whole)
    FROM dim_repeat_trip_distribution whole
    UNION ALL SELECT 'monthly_target_trips', count(*), count(DISTINCT whole)
    FROM monthly_target_trips whole
    UNION ALL SELECT 'monthly_target_new_passengers', count(*), count(DISTINCT whole)
    FROM monthly_target_new_passengers whole
    UNION ALL SELECT 'city_target_passenger_rating', count(*), count(DISTINCT whole)
    FROM city_target_passenger_rating whole
), promotions AS (SELECT *, unnest([1, 2]) AS promotion FROM sources)
SELECT table_name, promotion, row_count * (promotion - 1) AS rows_before, row_count AS rows_appended,
       row_count * promotion AS rows_after, distinct_rows
FROM promotions
