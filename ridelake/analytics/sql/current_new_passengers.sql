SELECT city_id, strftime(date, '%Y-%m') AS month, new_passengers
FROM ${typed_summary}
WHERE city_id IS NOT NULL AND date IS NOT NULL AND new_passengers IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY city_id, date_trunc('month', date)
    ORDER BY load_timestamp DESC NULLS LAST, file_row_num DESC NULLS LAST, new_passengers DESC) = 1
