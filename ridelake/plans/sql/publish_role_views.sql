WITH seen AS (
    SELECT *, is_masked AND reader_role = 'ANALYST' AS hidden
    FROM (
        SELECT *, unnest(['ANALYST', 'ACCOUNTADMIN']) AS reader_role
        FROM ${column_figures} JOIN ${gold_column_tags} USING (table_name, column_name)
    )
)
SELECT reader_role, table_name, column_name, data_type, row_count,
       if(hidden, 0, row_count - filled) AS null_values, if(hidden, -row_count, total) AS value_sum
FROM seen
