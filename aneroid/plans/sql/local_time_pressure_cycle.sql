-- uses: hourly, places, zones
WITH zoned AS (
    SELECT station, region, slp, obs_hour + to_hours(utc_offset) AS local_time
    FROM hourly
    JOIN places USING (station)
    JOIN (SELECT abbreviation, min(utc_offset) AS utc_offset FROM zones GROUP BY ALL)
        ON abbreviation = tz_abbreviation),
departures AS (
    SELECT *, slp - avg(slp) OVER local_day AS departure
    FROM zoned
    WINDOW local_day AS (PARTITION BY station, CAST(local_time AS DATE))
    QUALIFY count(*) OVER local_day = 24)
SELECT region, hour(local_time) AS local_hour, count(*) AS n_days, avg(departure) AS mean_departure
FROM departures
GROUP BY ALL
