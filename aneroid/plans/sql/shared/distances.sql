-- uses: positions
SELECT a.station, b.station AS neighbour,
    2 * 6371 * asin(least(1, list_distance(a.direction, b.direction) / 2)) AS distance_km
FROM positions a JOIN positions b ON a.station <> b.station
