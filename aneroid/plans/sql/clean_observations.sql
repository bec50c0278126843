-- uses: reports.landed, cleaned
SELECT station, obs_date, source, report_type, wnd, cig, vis, tmp, dew, slp, prp FROM cleaned
