-- uses: pressures
WITH wet AS (
    SELECT station, obs_hour, max(prp) AS rain,
        date_diff('hour', lag(obs_hour) OVER (PARTITION BY station ORDER BY obs_hour), obs_hour) AS apart
    FROM identified
    WHERE report_type = 'FM-15' AND prp > 0 AND prp <= 10
    GROUP BY station, obs_hour),
rains AS (
    SELECT station, min(obs_hour) AS start_hour, max(obs_hour) AS end_hour, count(*) AS wet_hours,
        round(sum(rain), 2) AS total_prp, max(rain) AS peak_prp
    FROM (SELECT *, count(*) FILTER (apart > 6) OVER (PARTITION BY station ORDER BY obs_hour) AS run FROM wet)
    GROUP BY station, run)
SELECT *,
    (SELECT min(slp) FROM pressures p
        WHERE p.station = r.station AND obs_hour BETWEEN start_hour AND end_hour) AS min_slp
FROM rains r
