SELECT texts[1] AS trip_id, texts[2]::DATE AS date, texts[3] AS city_id, texts[4] AS passenger_type,
       texts[5]::BIGINT AS distance_travelled_km, texts[6]::BIGINT AS fare_amount,
       texts[7]::BIGINT AS passenger_rating, texts[8]::BIGINT AS driver_rating,
       source_file, file_row_num, load_timestamp
FROM ${feed_records}
WHERE table_name = 'fact_trips' AND reason IS NULL
