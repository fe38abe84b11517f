SELECT table_name AS target_table_name, array_to_string(names, ',') AS layout,
       count(*) AS files, min(modified_at) AS first_seen, max(modified_at) AS last_seen,
       coalesce(array_to_string([name FOR name IN columns IF name NOT IN names], ','), '') AS missing_columns,
       coalesce(array_to_string([name FOR name IN names IF name NOT IN columns], ','), '') AS unknown_columns,
       [name FOR name IN names IF name IN columns] <> [name FOR name IN columns IF name IN names] AS reordered
FROM (SELECT *, [lower(field) FOR field IN fields] AS names FROM ${feed_lines} WHERE by_header AND file_row_num = 0)
GROUP BY table_name, names, columns
