-- uses: pressures
SELECT station, obs_day, avg(slp) AS slp FROM pressures GROUP BY ALL
