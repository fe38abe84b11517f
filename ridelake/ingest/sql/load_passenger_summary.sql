SELECT texts[1] AS month, texts[2] AS city_id,
       texts[3] AS new_passengers, texts[4] AS repeat_passenger, texts[5] AS total_passengers,
       source_file, file_row_num, load_timestamp
FROM ${feed_records}
WHERE table_name = 'fact_passenger_summary' AND reason IS NULL
