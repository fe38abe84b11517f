SELECT city_id, strftime(month, '%Y-%m') AS month, year(month) * 12 + month(month) AS month_index,
       first(total_target_trips
             ORDER BY load_timestamp DESC NULLS LAST, file_row_num DESC NULLS LAST, total_target_trips DESC)
           FILTER (total_target_trips IS NOT NULL) AS target_trips
FROM monthly_target_trips target
WHERE city_id IS NOT NULL AND target.month IS NOT NULL
GROUP BY ALL
