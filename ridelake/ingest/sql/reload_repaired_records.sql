-- Each file's repaired lines are read as the records of a file with the same path and header.
WITH latest AS (
    SELECT * FROM record_repairs
    QUALIFY row_number() OVER (PARTITION BY source_file, file_row_num ORDER BY repaired_at DESC, repair_id DESC) = 1
), cases AS MATERIALIZED (
    SELECT *, CASE WHEN is_line THEN row_number() OVER (PARTITION BY source_file, is_line ORDER BY file_row_num) END
                  AS place
    FROM (
        SELECT *, trim(repaired_line, ' ') <> '' AND NOT regexp_matches(repaired_line, '[\r\n]') AS is_line
        FROM ${quarantine_rejected_records} LEFT JOIN latest USING (source_file, file_row_num)
    )
), repaired_files AS MATERIALIZED (
    SELECT stage_path, modified_at,
           encode(line || chr(10) || string_agg(repaired_line, chr(10) ORDER BY place)) AS file_bytes
    FROM cases JOIN ${feed_lines} header ON stage_path = source_file AND header.file_row_num = 0
    WHERE is_line
    GROUP BY stage_path, modified_at, line
), accepted AS (
    WITH staged_files AS (FROM repaired_files)
    SELECT source_file, file_row_num AS place,
           array_to_string(list_transform(columns, lambda name, i: coalesce(
               CASE WHEN name IN date_columns THEN try_cast(texts[i] AS DATE)::VARCHAR
                    WHEN name IN number_columns THEN try_cast(texts[i] AS BIGINT)::VARCHAR
                    ELSE texts[i] END, '')), '|') AS stored_row
    FROM ${feed_records} JOIN ${feed_files} ON stage_path = source_file
    WHERE reason IS NULL
)
SELECT source_file, file_row_num, target_table_name, repair_id,
       CASE WHEN repair_id IS NULL THEN 'UNREPAIRED' WHEN stored_row IS NULL THEN 'STILL_REJECTED' ELSE 'RELOADED' END
           AS outcome,
       stored_row, if(stored_row IS NULL, NULL, TIMESTAMP '2025-04-22 02:00:00') AS load_timestamp
FROM cases LEFT JOIN accepted USING (source_file, place)
