SELECT o.station, station_name, region, sub_region, l.state, obs_date,
    year(obs_date) AS rdg_year, month(obs_date) AS rdg_month, day(obs_date) AS rdg_day, hour(obs_date) AS rdg_hour,
    coalesce(round(slp - lag(slp, 3) OVER ordered, 2), 0) AS slp_3hr_diff,
    coalesce(round(slp - lag(slp, 6) OVER ordered, 2), 0) AS slp_6hr_diff,
    coalesce(round(slp - lag(slp, 24) OVER ordered, 2), 0) AS slp_24hr_diff
FROM observations o JOIN locations l USING (station) JOIN regions r USING (state)
WHERE o.station IN (FROM watched_stations) AND report_type = 'FM-15' AND slp BETWEEN 20 AND 35 AND prp <= 10
WINDOW ordered AS (PARTITION BY o.station ORDER BY obs_date NULLS LAST, o.id, location_id, r.id)
