-- uses: pressures
SELECT id, station, obs_date, slp, lag(slp) OVER ordered AS previous_slp, lead(slp) OVER ordered AS next_slp
FROM (FROM pressures QUALIFY id = max(id) OVER (PARTITION BY station, obs_date))
WINDOW ordered AS (PARTITION BY station ORDER BY obs_date)
QUALIFY lag(obs_date) OVER ordered >= obs_date - INTERVAL 3 HOUR
    AND lead(obs_date) OVER ordered <= obs_date + INTERVAL 3 HOUR
    AND (round(slp - greatest(previous_slp, next_slp), 2) >= 0.30
        OR round(least(previous_slp, next_slp) - slp, 2) >= 0.30)
