SELECT file_path, row_number() OVER (ORDER BY file_path) AS file_no, matching_lines,
    CAST(sum(matching_lines) OVER (ORDER BY file_path) AS BIGINT) AS running_total,
    count(*) OVER () AS total_files, CAST(sum(matching_lines) OVER () AS BIGINT) AS total_lines
FROM (
    SELECT file_path, count(*) FILTER (regexp_matches(line_text, 'FM-1[25]')) AS matching_lines
    FROM station_file_lines
    WHERE regexp_full_match(file_path, '2024/[^/]*\.csv')
    GROUP BY file_path)
