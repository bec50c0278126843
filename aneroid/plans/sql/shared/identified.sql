SELECT *, date_trunc('hour', obs_date) AS obs_hour, CAST(obs_date AS DATE) AS obs_day
FROM observations
WHERE station IS NOT NULL AND obs_date IS NOT NULL
