SELECT table_name, source_file, count(*) AS row_count, min(file_row_num) AS first_row_num,
       max(file_row_num) AS last_row_num, sum(len(texts) - list_count(texts))::BIGINT AS null_fields
FROM ${feed_records}
WHERE reason IS NULL AND table_name NOT IN ('fact_trips', 'dim_date')
GROUP BY ALL
