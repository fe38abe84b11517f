SELECT source_file, file_row_num, table_name AS target_table_name, reason, column_name, field_count, line AS raw_line
FROM ${feed_records}
WHERE reason IS NOT NULL
