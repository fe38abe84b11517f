SELECT texts[1] AS city_id, texts[2] AS target_avg_passenger_rating,
       source_file, file_row_num, load_timestamp
FROM ${feed_records}
WHERE table_name = 'city_target_passenger_rating' AND reason IS NULL
