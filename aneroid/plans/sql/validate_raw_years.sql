-- uses: reports.landed, checked
SELECT file_year, count(*) AS n_rows,
    count(*) FILTER (NOT wanted) AS n_other_type,
    count(*) FILTER (wanted AND reason IS NOT NULL) AS n_malformed,
    count(*) FILTER (wanted AND reason IS NULL AND year(obs_time) <> file_year) AS n_out_of_year,
    count(*) FILTER (wanted AND reason IS NULL AND year(obs_time) = file_year) AS n_loadable,
    n_malformed = 0 AS strict_ok
FROM checked
GROUP BY file_year
