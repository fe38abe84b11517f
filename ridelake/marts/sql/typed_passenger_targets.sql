SELECT city_id, month AS month_text, target_new_passengers AS target_text,
       try_cast(regexp_extract(month, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS date,
       try_cast(regexp_extract(target_new_passengers, '^ *([+-]?\d{1,18}) *$', 1) AS BIGINT) AS target,
       file_row_num, load_timestamp
FROM monthly_target_new_passengers
