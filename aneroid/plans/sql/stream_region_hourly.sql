-- uses: readings, places
SELECT region, obs_hour, count(*) AS n_readings, count(DISTINCT station) AS n_stations,
    min(slp) AS min_slp, max(slp) AS max_slp, avg(slp) AS mean_slp
FROM readings JOIN places USING (station)
GROUP BY ALL
