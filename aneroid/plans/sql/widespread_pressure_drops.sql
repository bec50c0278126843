-- uses: changes, places
SELECT region, obs_hour, count(*) AS n_stations, count(*) FILTER (change <= -0.10) AS n_falling,
    min(change) AS min_change
FROM changes JOIN places USING (station)
WHERE span = 6
GROUP BY ALL
HAVING n_falling >= 2 AND n_falling >= n_stations / 2
