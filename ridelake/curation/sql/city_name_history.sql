WITH loads AS (
    SELECT city_id, city_name, load_timestamp FROM dim_city
    WHERE city_id IS NOT NULL AND load_timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY city_id, load_timestamp
                               ORDER BY file_row_num DESC NULLS LAST, city_name DESC NULLS LAST) = 1
), starts AS (
    SELECT * FROM loads
    WINDOW history AS (PARTITION BY city_id ORDER BY load_timestamp)
    QUALIFY row_number() OVER history = 1 OR city_name IS DISTINCT FROM lag(city_name) OVER history
)
SELECT city_id, (row_number() OVER versions)::INTEGER AS version, city_name, load_timestamp AS valid_from,
       lead(load_timestamp) OVER versions AS valid_to, valid_to IS NULL AS is_current
FROM starts
WINDOW versions AS (PARTITION BY city_id ORDER BY load_timestamp)
