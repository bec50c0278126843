-- uses: distances
WITH RECURSIVE links AS (
    SELECT station, neighbour FROM distances WHERE distance_km <= 1
    UNION SELECT a.station, b.station FROM stations a JOIN stations b USING (icao) WHERE icao <> ''),
reached AS (
    SELECT station, station AS member FROM stations
    UNION SELECT r.station, neighbour FROM reached r JOIN links l ON l.station = member)
SELECT station, min(member) AS site_id, count(*) AS site_size FROM reached GROUP BY station
