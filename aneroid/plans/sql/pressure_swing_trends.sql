-- uses: pressures, spikes
WITH sound_hours AS (
    SELECT station, obs_hour, slp
    FROM pressures ANTI JOIN spikes USING (station, obs_date)
    QUALIFY row_number() OVER (PARTITION BY station, obs_hour ORDER BY obs_date DESC, id DESC) = 1),
sizes AS (
    SELECT a.station, year(a.obs_hour) AS y, month(a.obs_hour) AS m, abs(round(a.slp - b.slp, 2)) AS size
    FROM sound_hours a JOIN sound_hours b ON a.station = b.station AND a.obs_hour = b.obs_hour + INTERVAL 24 HOUR),
swings AS (
    SELECT station, y, m, quantile_disc(size, 0.9) AS swing FROM sizes GROUP BY ALL HAVING count(*) >= 12),
pairs AS (
    SELECT station, a.y AS earlier, b.y AS later, round(b.swing - a.swing, 2) / (b.y - a.y) AS slope
    FROM swings a JOIN swings b USING (station, m)
    WHERE a.y < b.y)
SELECT station, min(earlier) AS first_year, max(later) AS last_year, count(*) AS n_pairs,
    count(*) FILTER (slope > 0) AS n_growing, count(*) FILTER (slope < 0) AS n_shrinking,
    quantile_disc(slope, 0.5) AS trend
FROM pairs
GROUP BY station
