-- uses: reports.landed, cleaned
SELECT station, obs_date, source, report_type, wnd, cig, vis, tmp, dew, slp, prp
FROM cleaned WHERE file_year = 2023 AND year(obs_date) = 2023
UNION ALL
SELECT * EXCLUDE (id, loaded_at) FROM observations WHERE year(obs_date) IS DISTINCT FROM 2023
