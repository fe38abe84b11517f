SELECT texts[1]::DATE AS month, texts[2] AS city_id, texts[3]::BIGINT AS total_target_trips,
       source_file, file_row_num, load_timestamp
FROM ${feed_records}
WHERE table_name = 'monthly_target_trips' AND reason IS NULL
