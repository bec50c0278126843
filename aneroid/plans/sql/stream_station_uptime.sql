-- uses: identified
WITH steps AS (
    SELECT station, obs_date,
        obs_date >= lag(obs_date) OVER (PARTITION BY station ORDER BY obs_date) + INTERVAL 4 HOUR AS starts
    FROM identified)
SELECT station, min(obs_date) AS session_start, max(obs_date) AS session_end, count(*) AS n_reports
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY station ORDER BY obs_date) AS run FROM steps)
GROUP BY station, run
