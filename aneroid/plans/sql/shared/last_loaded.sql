-- uses: identified
SELECT * FROM identified QUALIFY id = max(id) OVER (PARTITION BY station, obs_date, report_type)
