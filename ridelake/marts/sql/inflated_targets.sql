WITH in_mart AS (
    SELECT city_id, strftime(date, '%Y-%m') AS month,
           sum(total_target_trips)::BIGINT AS mart_target_trips, sum(target)::BIGINT AS mart_target_new_passengers,
           first(target ORDER BY load_timestamp DESC NULLS LAST, file_row_num DESC NULLS LAST, target DESC)
               FILTER (target IS NOT NULL) AS current_target_new_passengers
    FROM (SELECT city_id, month AS date, total_target_trips FROM monthly_target_trips)
    FULL JOIN ${typed_passenger_targets} USING (city_id, date)
    WHERE city_id IS NOT NULL AND date IS NOT NULL
    GROUP BY ALL
)
SELECT city_id, month, mart_target_trips, target_trips AS current_target_trips,
       mart_target_new_passengers, current_target_new_passengers
FROM in_mart LEFT JOIN ${current_trip_targets} USING (city_id, month)
WHERE mart_target_trips <> target_trips OR mart_target_new_passengers <> current_target_new_passengers
