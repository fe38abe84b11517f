WITH files AS (
    SELECT stage_path, metadata_id, status, octet_length(staged.file_bytes) AS size_bytes,
           if(status <> 'LOAD_FAILED', complete_archive_file_path || string_split(stage_path, '/')[-1], NULL)
               AS destination
    FROM staged_files staged
    LEFT JOIN ${feed_files} USING (stage_path)
    LEFT JOIN ${load_active_feeds} ON file_name = stage_path
), placed AS (
    SELECT *, CASE WHEN metadata_id IS NULL THEN 'UNCLAIMED'
                   WHEN status = 'LOAD_FAILED' THEN 'FAILED'
                   WHEN destination IS NULL OR destination IN (SELECT stage_path FROM staged_files) THEN 'KEPT'
                   WHEN stage_path > min(stage_path) OVER (PARTITION BY destination) THEN 'KEPT'
                   ELSE 'ARCHIVED' END AS outcome
    FROM files
)
SELECT stage_path, metadata_id, outcome, if(outcome = 'ARCHIVED', destination, stage_path) AS final_path, size_bytes
FROM placed
