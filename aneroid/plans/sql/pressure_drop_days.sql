-- uses: readings
SELECT station, year(obs_date) AS rdg_year, month(obs_date) AS rdg_month, count(DISTINCT obs_day) AS n_days,
    count(DISTINCT obs_day) FILTER (slp_3hr_diff <= -0.06) AS drop_days_3,
    count(DISTINCT obs_day) FILTER (slp_6hr_diff <= -0.10) AS drop_days_6,
    count(DISTINCT obs_day) FILTER (slp_24hr_diff <= -0.20) AS drop_days_24
FROM readings
GROUP BY ALL
