-- Each staged file that belongs to an active feed, with that feed and its table's business columns.
WITH tables(table_name, columns, date_columns, number_columns) AS (VALUES
    ('fact_trips',
     ['trip_id', 'date', 'city_id', 'passenger_type',
      'distance_travelled_km', 'fare_amount', 'passenger_rating', 'driver_rating'],
     ['date'], ['distance_travelled_km', 'fare_amount', 'passenger_rating', 'driver_rating']),
    ('dim_date', ['date', 'start_of_month', 'month_name', 'day_type'], ['date', 'start_of_month'], []),
    ('dim_city', ['city_id', 'city_name'], [], []),
    ('fact_passenger_summary', ['month', 'city_id', 'new_passengers', 'repeat_passenger', 'total_passengers'], [], []),
    ('dim_repeat_trip_distribution', ['month', 'city_id', 'trip_count', 'repeat_passenger_count'], [], []),
    ('monthly_target_trips', ['month', 'city_id', 'total_target_trips'], ['month'], ['total_target_trips']),
    ('monthly_target_new_passengers', ['month', 'city_id', 'target_new_passengers'], [], []),
    ('city_target_passenger_rating', ['city_id', 'target_avg_passenger_rating'], [], [])
), feeds AS (
    SELECT *, stage_name || '/' || file_path AS prefix,
           upper(trim(file_format_type, ' ')) = 'CSV_FORMAT_WITH_HEADER' AS by_header,
           replace(replace(regexp_escape(file_pattern), '\*', '.*'), '\?', '.') AS name_pattern
    FROM file_load_metadata JOIN tables ON table_name = lower(trim(bronze_table_name, ' '))
    WHERE upper(trim(is_active, ' ')) IN ('Y', 'YES', 'TRUE', '1')
      AND upper(trim(file_format_type, ' ')) IN ('CSV_FORMAT', 'CSV_FORMAT_WITH_HEADER')
)
SELECT stage_path, modified_at, file_bytes, metadata_id, complete_archive_file_path,
       table_name, by_header, columns, date_columns, number_columns
FROM staged_files JOIN feeds
  ON starts_with(stage_path, prefix)
 AND NOT contains(stage_path[length(prefix) + 1:], '/')
 AND regexp_full_match(stage_path[length(prefix) + 1:], name_pattern, 's')
QUALIFY row_number() OVER (PARTITION BY stage_path ORDER BY metadata_id) = 1
