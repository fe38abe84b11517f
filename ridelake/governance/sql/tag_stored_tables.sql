WITH changes(table_name, column_name, changed, new_value) AS (VALUES
    ('fact_trips', 'trip_id', true, 'STRING_INFO'),
    ('fact_trips', 'fare_amount', true, 'NUMERIC_INFO'),
    ('city_view', 'total_distance_km', true, 'NUMERIC_INFO'),
    ('city_view', 'avg_fare_per_km_new', true, NULL),
    ('passenger_view', 'target_avg_passenger_rating', true, 'STRING_INFO'),
    ('passenger_view', 'target_new_passengers', true, 'STRING_INFO')
), tagged AS (
    SELECT * REPLACE (if(changed, new_value, pii_info) AS pii_info)
    FROM ${column_figures}
    LEFT JOIN ${gold_column_tags} USING (table_name, column_name)
    LEFT JOIN changes USING (table_name, column_name)
)
SELECT table_name, column_name, pii_info, if(column_name = 'driver_rating', 'PII', NULL) AS sensitivity,
       if(pii_info IS NULL, filled, row_count) AS filled_values,
       if(pii_info IS NULL, like_masks, row_count) AS mask_values
FROM tagged
WHERE table_name <> 'executive_view'
