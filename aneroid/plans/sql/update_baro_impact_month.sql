-- uses: month_refreshed
SELECT station, obs_date, slp,
    coalesce(round(slp - lag(slp, 3) OVER ordered, 2), 0) AS slp_3hr_diff,
    coalesce(round(slp - lag(slp, 6) OVER ordered, 2), 0) AS slp_6hr_diff,
    coalesce(round(slp - lag(slp, 24) OVER ordered, 2), 0) AS slp_24hr_diff
FROM month_refreshed
WHERE station IS NOT NULL AND obs_date IS NOT NULL AND report_type = 'FM-15' AND slp BETWEEN 20 AND 35 AND prp <= 10
WINDOW ordered AS (PARTITION BY station ORDER BY obs_date, slp)
QUALIFY obs_date >= TIMESTAMP '2024-09-01'
