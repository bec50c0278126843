-- uses: pressures
SELECT station, obs_hour, slp
FROM pressures
QUALIFY row_number() OVER (PARTITION BY station, obs_hour ORDER BY obs_date DESC, id DESC) = 1
