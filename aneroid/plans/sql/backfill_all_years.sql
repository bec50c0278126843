-- uses: reports.in_files, cleaned
SELECT station, obs_date, source, report_type, wnd, cig, vis, tmp, dew, slp, prp
FROM cleaned WHERE year(obs_date) = file_year
UNION ALL
SELECT * EXCLUDE (id, loaded_at)
FROM observations WHERE obs_date IS NULL OR year(obs_date) NOT IN (SELECT file_year FROM file_fields)
