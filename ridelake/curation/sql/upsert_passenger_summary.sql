SELECT city_id, date_trunc('month', date)::DATE AS start_of_month,
       new_passengers, repeat_passengers, total_passengers, source_file, file_row_num, load_timestamp
FROM ${typed_summary}
WHERE city_id IS NOT NULL AND date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY city_id, start_of_month
    ORDER BY load_timestamp DESC NULLS LAST, file_row_num DESC NULLS LAST, source_file DESC NULLS LAST,
             total_passengers DESC NULLS LAST, new_passengers DESC NULLS LAST, repeat_passengers DESC NULLS LAST) = 1
