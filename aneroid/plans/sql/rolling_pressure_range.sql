-- uses: readings
SELECT id, station, obs_date, count(*) OVER one_day AS n_readings, min(slp) OVER one_day AS min_slp,
    max(slp) OVER one_day AS max_slp, avg(slp) OVER one_day AS mean_slp, round(max_slp - slp, 2) AS below_peak
FROM readings
WINDOW one_day AS (PARTITION BY station ORDER BY epoch_us(obs_date) RANGE 86399999999 PRECEDING)
