-- uses: reports.landed, cleaned
SELECT station, obs_date, source, report_type, wnd, cig, vis, tmp, dew, slp, prp
FROM cleaned WHERE file_year = 2024 AND strftime(obs_date, '%Y-%m') = '2024-09'
UNION ALL
SELECT * EXCLUDE (id, loaded_at) FROM observations WHERE strftime(obs_date, '%Y-%m') IS DISTINCT FROM '2024-09'
