-- uses: reports.in_files
WITH files AS (
    SELECT CAST(file_path[1:4] AS INT) AS obs_year, file_path[6:-5] AS station, file_path,
        count(*) FILTER (regexp_matches(line_text, 'FM-1[25]')) AS matching,
        (SELECT count(*) FROM reports r WHERE r.file_path = l.file_path AND report_type IN ('FM-12', 'FM-15')) AS typed
    FROM station_file_lines l
    WHERE regexp_full_match(file_path, '\d{4}/[^/.]*\.csv')
    GROUP BY file_path),
stored AS (
    SELECT year(obs_date) AS obs_year, station, count(*) AS n
    FROM observations
    WHERE station IS NOT NULL AND year(obs_date) IN (SELECT obs_year FROM files)
    GROUP BY ALL)
SELECT obs_year, station,
    coalesce(matching, 0) AS matching_lines, coalesce(typed, 0) AS typed_lines, coalesce(n, 0) AS table_rows,
    matching_lines - table_rows AS difference,
    CASE WHEN file_path IS NULL THEN 'no_file' WHEN difference = 0 THEN 'match'
        WHEN table_rows = 0 THEN 'not_loaded' ELSE 'mismatch' END AS status
FROM files FULL JOIN stored USING (obs_year, station)
