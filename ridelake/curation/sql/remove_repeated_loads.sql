SELECT * FROM dim_repeat_trip_distribution WHERE source_file IS NULL OR load_timestamp IS NULL
UNION ALL
SELECT DISTINCT * FROM dim_repeat_trip_distribution
WHERE source_file IS NOT NULL
QUALIFY load_timestamp = max(load_timestamp) OVER (PARTITION BY source_file)
