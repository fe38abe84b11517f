WITH per_file AS (
    SELECT stage_path, file.table_name, count(file_row_num) AS parsed, count(reason) AS errors,
           min({'number': file_row_num, 'name': column_name, 'fields': field_count})
               FILTER (reason IS NOT NULL) AS error
    FROM ${feed_files} file LEFT JOIN ${feed_records} ON source_file = stage_path
    GROUP BY ALL
)
SELECT 'bronze' AS target_schema_name, stage_path AS file_name, table_name AS target_table_name,
       TIMESTAMP '2025-04-15 02:00:00' AS last_load_time,
       CASE errors WHEN 0 THEN 'LOADED' WHEN parsed THEN 'LOAD_FAILED' ELSE 'PARTIALLY_LOADED' END AS status,
       parsed - errors AS row_count, parsed AS row_parsed,
       coalesce('unreadable value in column ' || error.name, 'wrong number of fields: ' || error.fields)
           AS first_error_message,
       error.number AS first_error_line_number, error.name AS first_error_col_name,
       errors AS error_count, 'svc_loader' AS created_by
FROM per_file
