WITH daily AS MATERIALIZED (
    SELECT city_id, date, count(*) AS counted
    FROM fact_trips
    WHERE city_id IS NOT NULL AND date IN (SELECT date FROM dim_date)
    GROUP BY ALL
), every_day AS (
    SELECT city_id, unnest((SELECT list(DISTINCT date) FROM daily)) AS date FROM (SELECT DISTINCT city_id FROM daily)
), tested AS (
    SELECT city_id, date, coalesce(counted, 0) AS trips, avg(coalesce(counted, 0)) OVER four_weeks AS baseline
    FROM every_day LEFT JOIN daily USING (city_id, date)
    WINDOW four_weeks AS (PARTITION BY city_id, dayofweek(date) ORDER BY date
                          RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 7 DAYS PRECEDING)
    QUALIFY count(*) OVER four_weeks = 4
)
SELECT *, (trips - baseline) / sqrt(baseline + 1) AS score FROM tested WHERE abs(score) >= 4
