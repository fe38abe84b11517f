SELECT table_name || '_dynamic' AS table_name, column_name, ordinal, row_count, null_count, distinct_count
FROM ${bronze_columns}
