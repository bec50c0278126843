-- uses: hourly
WITH runs AS (
    SELECT h.*,
        count(*) FILTER (p.slp IS NULL OR h.slp > p.slp) OVER (PARTITION BY h.station ORDER BY h.obs_hour) AS run
    FROM hourly h LEFT JOIN hourly p ON p.station = h.station AND p.obs_hour = h.obs_hour - INTERVAL 1 HOUR)
SELECT station, min(obs_hour) AS start_hour, max(obs_hour) AS end_hour, count(*) AS n_hours,
    round(arg_min(slp, obs_hour) - arg_max(slp, obs_hour), 2) AS total_fall, arg_max(slp, obs_hour) AS end_slp
FROM runs
GROUP BY station, run
HAVING total_fall >= 0.10
