-- uses: load_counts
SELECT obs_year,
    count(*) FILTER (status <> 'no_file') AS n_files, count(*) FILTER (status <> 'match') AS n_unreconciled,
    CAST(sum(matching_lines) AS BIGINT) AS matching_lines, CAST(sum(typed_lines) AS BIGINT) AS typed_lines,
    CAST(sum(table_rows) AS BIGINT) AS table_rows, CAST(sum(difference) AS BIGINT) AS difference
FROM load_counts
GROUP BY obs_year
