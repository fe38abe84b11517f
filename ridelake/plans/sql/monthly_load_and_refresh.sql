-- The executive mart over the bronze tables plus the accepted records of the staged files.
WITH all_trips AS (
    FROM fact_trips UNION ALL SELECT * EXCLUDE (source_file, file_row_num, load_timestamp) FROM ${load_trip_files}
),
all_cities AS (FROM dim_city UNION ALL FROM ${load_dim_city}),
all_summaries AS (FROM fact_passenger_summary UNION ALL FROM ${load_passenger_summary}),
all_trip_targets AS (FROM monthly_target_trips UNION ALL FROM ${load_target_trips}),
all_passenger_targets AS (FROM monthly_target_new_passengers UNION ALL FROM ${load_target_new_passengers})
SELECT * FROM (
    WITH fact_trips AS (FROM all_trips),
         dim_city AS (FROM all_cities),
         fact_passenger_summary AS (FROM all_summaries),
         monthly_target_trips AS (FROM all_trip_targets),
         monthly_target_new_passengers AS (FROM all_passenger_targets)
    SELECT * FROM ${executive_view}
)
