-- The lines of the feeds' files with their fields. The header is line 0.
WITH byte_runs AS (
    -- In hex digits: a run of valid UTF-8 (group 1), or else the longest start of a broken character.
    SELECT * EXCLUDE (file_bytes), regexp_extract_all(hex(file_bytes),
        '((?:[0-7].|(?:C[2-9A-F]|D.|E0[AB].|ED[89].|E[1-9ABCEF][89AB].'
        || '|(?:F0[9AB].|F[1-3][89AB].|F48.)[89AB].)[89AB].)+)'
        || '|E0[AB].|ED[89].|E[1-9ABCEF][89AB].|(?:F0[9AB].|F[1-3][89AB].|F48.)(?:[89AB].)?|..', 1) AS runs
    FROM ${feed_files}
), texts AS (
    SELECT * EXCLUDE (runs), string_split(regexp_replace(
        decode(unhex(array_to_string([coalesce(nullif(run, ''), 'EFBFBD') FOR run IN runs], ''))),
        '^\x{FEFF}', ''), chr(10)) AS lines
    FROM byte_runs
), lines AS (
    SELECT * EXCLUDE (lines), regexp_replace(unnest(lines), '\r$', '') AS line,
           generate_subscripts(lines, 1) AS position
    FROM texts
)
SELECT * EXCLUDE (position),
       row_number() OVER (PARTITION BY stage_path ORDER BY position) - 1 AS file_row_num,
       CASE WHEN by_header
            THEN [if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
                  FOR field IN [trim(raw, ' ')
                                FOR raw IN regexp_extract_all(line || ',', '( *"(?:[^"]|"")*" *|[^,]*),', 1)]]
            ELSE string_split(line, ',') END AS fields
FROM lines
WHERE trim(line, ' ') <> ''
