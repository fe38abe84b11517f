-- Every record of the feeds' files: its texts in table order, and why it is rejected, if it is.
WITH lines AS MATERIALIZED ${feed_lines},
bound AS (
    SELECT record.*, if(record.by_header, [lower(name) FOR name IN header.fields], record.columns) AS names
    FROM lines record JOIN lines header USING (stage_path)
    WHERE header.file_row_num = 0 AND record.file_row_num > 0
), texts AS (
    SELECT *, [nullif(fields[list_position(names, name)], '') FOR name IN columns] AS texts FROM bound
), checked AS (
    SELECT *, len(fields) = len(names) AS fits,
           list_filter(columns, lambda name, i: texts[i] IS NOT NULL AND (
               name IN date_columns
               AND try_cast(regexp_extract(texts[i], '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) IS NULL
               OR name IN number_columns AND NOT regexp_full_match(texts[i], ' *[+-]?\d{1,18} *')))[1] AS unreadable
    FROM texts
)
SELECT stage_path AS source_file, file_row_num, TIMESTAMP '2025-04-15 02:00:00' AS load_timestamp,
       table_name, texts, line, len(fields)::INTEGER AS field_count,
       CASE WHEN NOT fits THEN 'FIELD_COUNT' WHEN unreadable IS NOT NULL THEN 'BAD_VALUE' END AS reason,
       CASE WHEN fits THEN unreadable END AS column_name
FROM checked
