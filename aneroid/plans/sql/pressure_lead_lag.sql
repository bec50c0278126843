-- uses: neighbours, changes
SELECT own.station, lag_hours, neighbour, count(*) AS n_pairs,
    CASE WHEN count(DISTINCT own.change) > 1 AND count(DISTINCT other.change) > 1
        THEN corr(own.change, other.change) END AS correlation
FROM (SELECT *, unnest(range(-6, 7)) AS lag_hours FROM changes JOIN neighbours USING (station)
    WHERE span = 3 AND place = 1) own
JOIN changes other
    ON other.span = 3 AND other.station = neighbour AND other.obs_hour = own.obs_hour + to_hours(lag_hours)
GROUP BY own.station, lag_hours, neighbour
HAVING count(*) >= 24
