SELECT texts[1] AS city_id, texts[2] AS city_name,
       source_file, file_row_num, load_timestamp
FROM ${feed_records}
WHERE table_name = 'dim_city' AND reason IS NULL
