-- Per column of the marts and the trips: its type, rows, values, their sum, and the values that look like a mask.
WITH cells AS (
    SELECT 'executive_view' AS table_name, *
    FROM (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] AS "\0" FROM ${executive_view})
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'city_view', *
    FROM (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] AS "\0" FROM ${city_view})
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'passenger_view', *
    FROM (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] AS "\0" FROM ${passenger_view})
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'fact_trips', *
    FROM (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] AS "\0" FROM fact_trips)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
), typed AS (
    SELECT table_name, column_name, lower(replace(cell[1], 'VARCHAR', 'string')) AS data_type, cell[2] AS text,
           if(data_type IN ('bigint', 'double'), try_cast(text AS DOUBLE), NULL) AS number
    FROM cells
)
SELECT table_name, column_name, data_type, count(*) AS row_count, count(text) AS filled, sum(number) AS total,
       count(*) FILTER (number = -1 OR text = '**MASKED**') AS like_masks
FROM typed
GROUP BY ALL
