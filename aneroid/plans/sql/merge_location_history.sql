-- uses: stations, new_locations
WITH known AS (SELECT station, station_name, state, lat, lon FROM stations),
fetched AS (
    SELECT station, station_name, state, lat, lon
    FROM new_locations
    QUALIFY row_number() OVER (
        PARTITION BY station
        ORDER BY end_date DESC, lat DESC, lon DESC, station_name DESC NULLS LAST, state DESC NULLS LAST) = 1),
versions AS (
    SELECT *, 'unchanged' AS change FROM (FROM fetched INTERSECT FROM known)
    UNION ALL
    SELECT *, if(station IN (SELECT station FROM known), 'changed', 'added') FROM (FROM fetched EXCEPT FROM known)
    UNION ALL
    SELECT *, if(station IN (SELECT station FROM fetched), 'superseded', 'dropped')
    FROM (FROM known EXCEPT FROM fetched))
SELECT station, change NOT IN ('superseded', 'dropped') AS is_current, change, station_name, state, lat, lon
FROM versions
