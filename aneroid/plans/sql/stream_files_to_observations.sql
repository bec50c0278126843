-- uses: reports.in_files, cleaned
SELECT DISTINCT station, obs_date, source, report_type, wnd, cig, vis, tmp, dew, slp, prp FROM cleaned
