-- uses: identified
WITH series AS (
    SELECT station, obs_date, measure, stuck_value
    FROM (
        SELECT *, 'tmp' AS measure, tmp AS stuck_value FROM identified WHERE tmp BETWEEN -130 AND 140
        UNION ALL SELECT *, 'slp', slp FROM identified WHERE slp BETWEEN 20 AND 35)
    WHERE report_type = 'FM-15'
    QUALIFY id = max(id) OVER (PARTITION BY station, measure, obs_date)),
steps AS (
    SELECT *, stuck_value = lag(stuck_value) OVER ordered
        AND obs_date <= lag(obs_date) OVER ordered + INTERVAL 2 HOUR AS continues
    FROM series
    WINDOW ordered AS (PARTITION BY station, measure ORDER BY obs_date))
SELECT station, measure, min(obs_date) AS first_date, max(obs_date) AS last_date, stuck_value, count(*) AS n_readings
FROM (
    SELECT *, count(*) FILTER (NOT continues) OVER (PARTITION BY station, measure ORDER BY obs_date) AS run FROM steps)
GROUP BY station, measure, run, stuck_value
HAVING last_date >= first_date + INTERVAL 8 HOUR
