WITH reports AS (
    SELECT city_id, strftime(date, '%Y-%m') AS month, row_number() OVER history AS position,
           lag(total_passengers) OVER history AS previous_total, total_passengers AS new_total,
           load_timestamp AS restated_at, first(load_timestamp) OVER history AS first_report
    FROM ${typed_summary}
    WHERE city_id IS NOT NULL AND date IS NOT NULL AND total_passengers IS NOT NULL AND load_timestamp IS NOT NULL
    WINDOW history AS (PARTITION BY city_id, strftime(date, '%Y-%m')
                       ORDER BY load_timestamp, file_row_num NULLS FIRST, total_passengers)
)
SELECT city_id, month, (row_number() OVER (PARTITION BY city_id, month ORDER BY position))::INTEGER AS revision,
       previous_total, new_total, new_total - previous_total AS total_change, restated_at,
       (restated_at::DATE - first_report::DATE)::INTEGER AS days_after_first
FROM reports
WHERE new_total <> previous_total
