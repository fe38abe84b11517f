-- Both forms of the passenger mart. Each defines "months" and "rated_days" before it includes this.
SELECT k.city_id, k.city_name, k.month_text AS month_key, k.month_name, k.start_of_month,
       k.everyone AS total_passengers, k.newcomers AS new_passengers, k.returners AS repeat_passengers,
       k.returners / nullif(k.everyone, 0) AS repeat_passenger_rate,
       by_passengers AS avg_passenger_rating, by_drivers AS avg_driver_rating,
       goal.target_avg_passenger_rating, plan.target_text AS target_new_passengers,
       k.newcomers - plan.target AS new_pax_target_delta,
       k.newcomers / nullif(plan.target, 0) AS new_pax_target_attainment
FROM (
    SELECT city_id, city_name, month_text, month_name, start_of_month,
           sum(total_passengers)::BIGINT AS everyone,
           sum(new_passengers)::BIGINT AS newcomers,
           sum(repeat_passengers)::BIGINT AS returners
    FROM ${typed_summary} JOIN dim_city USING (city_id) JOIN months ON start_of_month = date
    GROUP BY ALL
) k
LEFT JOIN (
    SELECT city_id, start_of_month, avg(passenger_rating) AS by_passengers, avg(driver_rating) AS by_drivers
    FROM fact_trips JOIN rated_days USING (date)
    GROUP BY ALL
) USING (city_id, start_of_month)
LEFT JOIN ${typed_passenger_targets} plan USING (city_id, month_text)
LEFT JOIN monthly_target_trips partner ON partner.city_id = k.city_id AND partner.month = plan.date
LEFT JOIN city_target_passenger_rating goal ON goal.city_id = k.city_id
