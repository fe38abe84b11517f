WITH passenger_targets AS (
    SELECT city_id, strftime(date, '%Y-%m') AS month,
           first(target ORDER BY load_timestamp DESC NULLS LAST, file_row_num DESC NULLS LAST, target DESC)
               FILTER (target IS NOT NULL) AS target_new_passengers
    FROM ${typed_passenger_targets}
    WHERE city_id IS NOT NULL AND date IS NOT NULL
    GROUP BY ALL
), rating_targets AS (
    SELECT city_id,
           first(target ORDER BY load_timestamp DESC NULLS LAST, file_row_num DESC NULLS LAST, target DESC)
               AS target_rating
    FROM (SELECT *, try_cast(target_avg_passenger_rating AS DOUBLE) AS target FROM city_target_passenger_rating)
    WHERE regexp_full_match(target_avg_passenger_rating, ' *[+-]?\d{1,18}(\.\d+)? *')
    GROUP BY ALL
), scores AS (
    SELECT city_id, month, coalesce(actual.trips, 0) AS trips, target_trips,
           coalesce(actual.trips, 0) / nullif(target_trips, 0) AS trip_attainment,
           new_passengers, target_new_passengers,
           new_passengers / nullif(target_new_passengers, 0) AS new_passenger_attainment,
           rating AS avg_passenger_rating, target_rating, rating / nullif(target_rating, 0) AS rating_attainment
    FROM ${city_month_trips} actual
    FULL JOIN ${current_trip_targets} USING (city_id, month)
    FULL JOIN passenger_targets USING (city_id, month)
    LEFT JOIN ${current_new_passengers} USING (city_id, month)
    LEFT JOIN rating_targets USING (city_id)
)
SELECT *,
       len([score FOR score IN [trip_attainment, new_passenger_attainment, rating_attainment] IF score >= 1])::INTEGER
           AS targets_met
FROM scores
