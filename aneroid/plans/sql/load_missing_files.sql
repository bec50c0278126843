-- uses: reports.in_files, cleaned
SELECT station, obs_date, source, report_type, wnd, cig, vis, tmp, dew, slp, prp
FROM cleaned c
WHERE file_path[6:] = station || '.csv' AND NOT contains(station, '.') AND year(obs_date) = file_year
    AND NOT EXISTS (FROM observations o WHERE o.station = c.station AND year(o.obs_date) = c.file_year)
