SELECT texts[1] AS month, texts[2] AS city_id, texts[3] AS trip_count, texts[4] AS repeat_passenger_count,
       source_file, file_row_num, load_timestamp
FROM ${feed_records}
WHERE table_name = 'dim_repeat_trip_distribution' AND reason IS NULL
