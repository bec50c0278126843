SELECT problem, key_value, count(*) AS n_rows
FROM (
    SELECT 'repeated_station' AS problem, station AS key_value FROM locations
    UNION ALL SELECT 'repeated_state', state FROM regions
    UNION ALL SELECT 'unknown_station', station FROM observations ANTI JOIN locations USING (station)
    UNION ALL SELECT 'unknown_state', state FROM locations ANTI JOIN regions USING (state)
    UNION ALL
    SELECT 'unknown_zone', tz_abbreviation FROM regions ANTI JOIN raw_time_zones ON abbreviation = tz_abbreviation)
WHERE key_value IS NOT NULL
GROUP BY problem, key_value
HAVING problem LIKE 'unknown%' OR count(*) > 1
