-- uses: reports.landed, checked
SELECT station, obs_date, source, report_type, wnd, cig, vis, tmp, dew, slp, aa1, file_year, reason
FROM checked
WHERE wanted AND reason IS NOT NULL
