-- uses: distances, pressures
SELECT station, row_number() OVER (PARTITION BY station ORDER BY round(distance_km * 1000), neighbour) AS place,
    neighbour, distance_km
FROM distances
WHERE station IN (SELECT station FROM observations)
    AND neighbour IN (SELECT station FROM pressures GROUP BY station HAVING count(DISTINCT obs_day) >= 7)
QUALIFY place <= 5
