-- uses: daily, stations
WITH RECURSIVE shared_days AS (
    SELECT station, state, obs_day, slp
    FROM daily JOIN stations USING (station)
    WHERE state <> ''
    QUALIFY count(*) OVER (PARTITION BY state, obs_day) >= 2),
passes AS (
    SELECT 0 AS pass, station, state, count(*) AS n_days, CAST(0 AS DOUBLE) AS bias
    FROM shared_days GROUP BY station, state
    UNION ALL
    SELECT pass + 1, station, state, count(*), avg(slp - level)
    FROM (
        SELECT *, avg(slp - bias) OVER (PARTITION BY state, obs_day) AS level
        FROM shared_days JOIN passes USING (station, state))
    WHERE pass < 10
    GROUP BY pass, station, state)
SELECT station, state, n_days, bias FROM passes WHERE pass = 10
