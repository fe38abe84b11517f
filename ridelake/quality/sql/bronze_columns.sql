-- The columns of the bronze tables, with their positions and with counts of their values.
WITH columns AS (
    SELECT table_name, column_name, ordinal_position::INTEGER AS ordinal, data_type
    FROM information_schema.columns
    WHERE table_name IN ('fact_trips', 'dim_date', 'dim_city', 'fact_passenger_summary', 'dim_repeat_trip_distribution',
                         'monthly_target_trips', 'monthly_target_new_passengers', 'city_target_passenger_rating')
)
SELECT columns.*, count(cells.table_name) AS row_count, count(cells.table_name) - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count
FROM columns LEFT JOIN ${bronze_cells} cells USING (table_name, column_name)
GROUP BY ALL
