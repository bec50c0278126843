-- uses: neighbours
WITH RECURSIVE lows AS (
    SELECT station, obs_day, min(slp) AS depth, row_number() OVER (ORDER BY obs_day, station) AS low
    FROM pressures WHERE slp <= 29.60 GROUP BY station, obs_day),
one_way AS (
    SELECT a.low, b.low AS other FROM lows a JOIN lows b ON a.station = b.station AND b.obs_day = a.obs_day + 1
    UNION ALL
    SELECT a.low, b.low
    FROM lows a
    JOIN neighbours n ON n.station = a.station AND distance_km <= 500
    JOIN lows b ON b.station = neighbour AND b.obs_day = a.obs_day),
links AS (FROM one_way UNION SELECT other, low FROM one_way),
reached AS (
    SELECT low, low AS origin FROM lows
    UNION SELECT other, origin FROM reached JOIN links USING (low) WHERE origin < other)
SELECT min(obs_day) AS first_day, arg_min(station, low) AS first_station, max(obs_day) AS last_day, count(*) AS n_lows,
    count(DISTINCT station) AS n_stations, min(depth) AS min_slp
FROM lows JOIN (SELECT low, min(origin) AS origin FROM reached GROUP BY low) USING (low)
GROUP BY origin
