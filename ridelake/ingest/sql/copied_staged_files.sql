SELECT stage_path,
       first(stage_path) OVER (PARTITION BY table_name, file_bytes ORDER BY modified_at, stage_path) AS copy_of,
       table_name AS target_table_name, modified_at, octet_length(file_bytes) AS size_bytes
FROM ${feed_files}
WHERE octet_length(file_bytes) > 0
QUALIFY copy_of <> stage_path
