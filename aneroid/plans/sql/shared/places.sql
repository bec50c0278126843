-- uses: stations, states
SELECT station, station_name, state, region, sub_region, tz_abbreviation
FROM stations JOIN states USING (state)
WHERE region IS NOT NULL
