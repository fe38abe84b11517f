WITH monthly AS (
    SELECT city_id, strftime(date, '%Y-%m') AS month, year(date) * 12 + month(date) AS month_index,
           sum(repeat_passengers)::BIGINT AS repeat_passengers, sum(total_passengers)::BIGINT AS total_passengers
    FROM ${typed_summary}
    WHERE city_id IS NOT NULL AND date IS NOT NULL AND repeat_passengers IS NOT NULL AND total_passengers IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (month_index), repeat_passengers / nullif(total_passengers, 0) AS repeat_rate,
       sum(repeat_passengers) OVER recent / nullif(sum(total_passengers) OVER recent, 0) AS three_month_rate,
       sum(repeat_passengers) OVER network / nullif(sum(total_passengers) OVER network, 0) AS network_rate
FROM monthly
WINDOW recent AS (PARTITION BY city_id ORDER BY month_index RANGE 2 PRECEDING), network AS (PARTITION BY month)
