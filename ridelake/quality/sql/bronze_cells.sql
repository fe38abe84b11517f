-- Every value of the bronze tables as text, nulls included.
SELECT 'fact_trips' AS table_name, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM fact_trips) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'dim_date', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_date)
     UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'dim_city', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_city)
     UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'fact_passenger_summary', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM fact_passenger_summary)
     UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'dim_repeat_trip_distribution', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_repeat_trip_distribution)
     UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'monthly_target_trips', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM monthly_target_trips)
     UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'monthly_target_new_passengers', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM monthly_target_new_passengers)
     UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'city_target_passenger_rating', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM city_target_passenger_rating)
     UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
