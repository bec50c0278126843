-- uses: hourly
-- Values more than 200 hours back weigh less than a double can hold.
WITH steps AS (
    SELECT *, date_diff('hour', lag(obs_hour) OVER (PARTITION BY station ORDER BY obs_hour), obs_hour) AS apart
    FROM hourly),
runs AS (SELECT *, count(*) FILTER (apart > 6) OVER (PARTITION BY station ORDER BY obs_hour) AS run FROM steps)
SELECT station, obs_hour, slp,
    list_reduce(
        list(slp) OVER (PARTITION BY station, run ORDER BY obs_hour ROWS 200 PRECEDING),
        lambda so_far, x: 0.2 * x + 0.8 * so_far) AS smoothed
FROM runs
