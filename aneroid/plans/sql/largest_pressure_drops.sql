-- uses: changes, places
SELECT region, year(obs_hour) AS obs_year,
    row_number() OVER (PARTITION BY region, year(obs_hour) ORDER BY change, obs_hour, station) AS place,
    station, obs_hour, slp, change AS change_24h
FROM (
    FROM changes
    WHERE span = 24 AND change < 0
    QUALIFY row_number() OVER (PARTITION BY station, CAST(obs_hour AS DATE) ORDER BY change, obs_hour) = 1)
JOIN places USING (station)
QUALIFY place <= 10
