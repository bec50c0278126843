-- uses: reports.in_files, cleaned, new_locations, new_regions
SELECT station, station_name, region, sub_region, state, obs_date,
    year(obs_date) AS rdg_year, month(obs_date) AS rdg_month, day(obs_date) AS rdg_day, hour(obs_date) AS rdg_hour,
    coalesce(round(slp - lag(slp, 3) OVER ordered, 2), 0) AS slp_3hr_diff,
    coalesce(round(slp - lag(slp, 6) OVER ordered, 2), 0) AS slp_6hr_diff,
    coalesce(round(slp - lag(slp, 24) OVER ordered, 2), 0) AS slp_24hr_diff
FROM cleaned JOIN new_locations USING (station) JOIN new_regions USING (state)
WHERE year(obs_date) = file_year AND report_type = 'FM-15' AND slp BETWEEN 20 AND 35 AND prp <= 10
WINDOW ordered AS (PARTITION BY station ORDER BY obs_date, slp, station_name NULLS FIRST, state, region, sub_region)
