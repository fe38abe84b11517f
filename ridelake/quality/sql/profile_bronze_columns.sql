WITH columns AS MATERIALIZED ${bronze_columns},
frequencies AS (
    SELECT table_name, column_name, cell, count(*) AS copies,
           CASE WHEN data_type = 'BIGINT' THEN try_cast(cell AS BIGINT) END AS number
    FROM ${bronze_cells} JOIN columns USING (table_name, column_name)
    WHERE cell IS NOT NULL
    GROUP BY ALL
)
SELECT table_name, column_name, null_count, distinct_count,
       first(cell ORDER BY number, cell) AS min_value,
       last(cell ORDER BY number, cell) AS max_value,
       first(cell ORDER BY copies DESC, number, cell) AS top_value,
       coalesce(max(copies), 0) AS top_count,
       max(length(cell))::INTEGER AS max_length
FROM columns LEFT JOIN frequencies USING (table_name, column_name)
WHERE column_name NOT IN ('source_file', 'file_row_num', 'load_timestamp')
GROUP BY ALL
