WITH counts AS (
    SELECT 'executive_view' AS table_name, *
    FROM (SELECT count(COLUMNS(*)) FROM ${executive_view}) UNPIVOT (filled FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'city_view', *
    FROM (SELECT count(COLUMNS(*)) FROM ${city_view}) UNPIVOT (filled FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'passenger_view', *
    FROM (SELECT count(COLUMNS(*)) FROM ${passenger_view}) UNPIVOT (filled FOR column_name IN (COLUMNS(*)))
), classified AS (
    SELECT *, starts_with(column_name, 'target_') AS is_text,
           CASE WHEN table_name = 'passenger_view'
                THEN regexp_matches(column_name, 'total_passengers|rating|target')
                ELSE regexp_matches(column_name, 'revenue|fare')
                     OR (table_name, column_name) = ('executive_view', 'total_distance_km') END AS is_tagged
    FROM counts
)
SELECT table_name, column_name, if(is_tagged, 'NUMERIC_INFO', NULL) AS pii_info,
       is_tagged AND NOT is_text AS is_masked, is_tagged AND is_text AS type_mismatch,
       if(is_masked, 0, filled) AS clear_values
FROM classified
