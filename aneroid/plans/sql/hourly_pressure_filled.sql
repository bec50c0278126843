-- uses: hourly
WITH steps AS (
    SELECT *, date_diff('hour', obs_hour, lead(obs_hour) OVER ordered) AS apart, lead(slp) OVER ordered AS next_slp
    FROM hourly
    WINDOW ordered AS (PARTITION BY station ORDER BY obs_hour))
SELECT station, obs_hour, slp, false AS filled FROM hourly
UNION ALL
SELECT station, obs_hour + to_hours(i), slp + (next_slp - slp) * i / apart, true
FROM (SELECT *, unnest(range(1, apart)) AS i FROM steps WHERE apart <= 7)
