SELECT year(obs_date) AS obs_year, station, count(*) AS n_rows, min(obs_date) AS first_date, max(obs_date) AS last_date
FROM observations
GROUP BY ALL
