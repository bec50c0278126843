-- uses: stations, states, zones
SELECT id, station, station_name, state, region, sub_region, obs_date,
    obs_date + to_hours((SELECT min(utc_offset) FROM zones WHERE abbreviation = tz_abbreviation)) AS local_time, slp
FROM observations LEFT JOIN stations USING (station) LEFT JOIN states USING (state)
