-- uses: daily, positions
WITH near AS (
    SELECT station, grid_lat, grid_lon, radians(grid_lat) AS a, radians(grid_lon) AS b,
        2 * 6371 * asin(least(1, list_distance(direction, [cos(a) * cos(b), cos(a) * sin(b), sin(a)]) / 2)) AS km
    FROM positions, range(-89, 90) lats (grid_lat), range(-180, 180) lons (grid_lon)
    WHERE abs(grid_lat - lat) < 2 AND km <= 150)
SELECT obs_day, grid_lat, grid_lon, count(*) AS n_stations,
    sum(slp / greatest(km, 1) ^ 2) / sum(1 / greatest(km, 1) ^ 2) AS slp
FROM daily JOIN near USING (station)
GROUP BY obs_day, grid_lat, grid_lon
