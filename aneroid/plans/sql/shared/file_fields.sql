-- The lines of the year folders' CSV files, split into unquoted fields, each with its file's header.
SELECT *,
    CAST(file_path[1:4] AS INT) AS file_year,
    line_no = min(line_no) OVER file AS is_header,
    arg_min(fields, line_no) OVER file AS names,
    line_text IN ('', arg_min(line_text, line_no) OVER file) AS skipped,
    NOT regexp_full_match(line_text || ',', '(("(?:[^"]|"")*"(?:[^",][^,]*)?|[^",][^,]*|),)*')
        OR len(fields) <> len(arg_min(fields, line_no) OVER file) AS broken
FROM (
    SELECT *,
        [CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"(?:[^",][^,]*)?|[^",][^,]*|),', 1)] AS fields
    FROM station_file_lines
    WHERE regexp_full_match(file_path, '\d{4}/[^/]*\.csv'))
WINDOW file AS (PARTITION BY file_path)
