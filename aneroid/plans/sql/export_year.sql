SELECT * FROM observations WHERE year(obs_date) = 2024
