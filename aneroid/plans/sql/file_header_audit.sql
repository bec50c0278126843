-- uses: file_fields
SELECT file_path, len(names) AS n_columns,
    coalesce(array_to_string(
        [name FOR name IN ['STATION', 'DATE', 'SOURCE', 'REPORT_TYPE', 'WND', 'CIG', 'VIS', 'TMP', 'DEW', 'SLP', 'AA1']
            IF NOT list_contains(names, name)], ','), '') AS missing_columns,
    count(*) FILTER (skipped AND NOT is_header) AS n_skipped,
    count(*) FILTER (NOT skipped AND broken) AS n_broken,
    count(*) FILTER (NOT skipped AND NOT broken) AS n_records
FROM file_fields
GROUP BY file_path, names
