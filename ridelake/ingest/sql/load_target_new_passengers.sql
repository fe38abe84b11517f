SELECT texts[1] AS month, texts[2] AS city_id, texts[3] AS target_new_passengers,
       source_file, file_row_num, load_timestamp
FROM ${feed_records}
WHERE table_name = 'monthly_target_new_passengers' AND reason IS NULL
