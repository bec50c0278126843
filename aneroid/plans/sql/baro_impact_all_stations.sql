-- uses: readings, places
SELECT id, station, station_name, region, sub_region, state, obs_date,
    year(obs_date) AS rdg_year, month(obs_date) AS rdg_month, day(obs_date) AS rdg_day, hour(obs_date) AS rdg_hour,
    slp_3hr_diff, slp_6hr_diff, slp_24hr_diff
FROM readings JOIN places USING (station)
