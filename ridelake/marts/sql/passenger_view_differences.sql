SELECT city_id, strftime(start_of_month, '%Y-%m') AS month,
       max(e.new_passengers) AS established_new_passengers, max(c.new_passengers) AS corrected_new_passengers,
       max(e.avg_passenger_rating) AS established_rating, max(c.avg_passenger_rating) AS corrected_rating,
       max(e.new_pax_target_attainment) AS established_attainment,
       max(c.new_pax_target_attainment) AS corrected_attainment,
       established_attainment >= 1 AND corrected_attainment < 1 AS falsely_met
FROM (SELECT DISTINCT * FROM ${passenger_view}) e
JOIN (SELECT DISTINCT * FROM ${passenger_view_corrected}) c USING (city_id, start_of_month, month_key)
GROUP BY city_id, month
