-- uses: neighbours, hourly
SELECT own.station, own.obs_hour, own.slp, count(*) AS n_neighbours, median(other.slp) AS neighbour_slp,
    round(own.slp - neighbour_slp, 3) AS deviation
FROM hourly own
JOIN neighbours n ON n.station = own.station AND distance_km <= 500
JOIN hourly other ON other.station = n.neighbour AND other.obs_hour = own.obs_hour
GROUP BY own.station, own.obs_hour, own.slp
HAVING n_neighbours >= 2 AND abs(deviation) >= 0.20
