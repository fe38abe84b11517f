SELECT city_id, month AS month_text,
       try_cast(regexp_extract(month, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS date,
       try_cast(regexp_extract(new_passengers, '^ *([+-]?\d{1,18}) *$', 1) AS BIGINT) AS new_passengers,
       try_cast(regexp_extract(repeat_passenger, '^ *([+-]?\d{1,18}) *$', 1) AS BIGINT) AS repeat_passengers,
       try_cast(regexp_extract(total_passengers, '^ *([+-]?\d{1,18}) *$', 1) AS BIGINT) AS total_passengers,
       source_file, file_row_num, load_timestamp
FROM fact_passenger_summary
