SELECT table_name, month, count(*) AS row_count, count(*) - count(load_timestamp) AS untimed_rows,
       count(*) FILTER (delay > 0) AS late_rows, count(DISTINCT city_id) FILTER (delay > 0) AS late_cities,
       coalesce(max(delay) FILTER (delay > 0), 0)::INTEGER AS max_days_late
FROM (SELECT *, load_timestamp::DATE - (last_day(date) + 15) AS delay FROM ${monthly_feed_rows})
GROUP BY ALL
