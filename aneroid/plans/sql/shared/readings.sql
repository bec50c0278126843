-- uses: pressures
SELECT *,
    coalesce(round(slp - lag(slp, 3) OVER ordered, 2), 0) AS slp_3hr_diff,
    coalesce(round(slp - lag(slp, 6) OVER ordered, 2), 0) AS slp_6hr_diff,
    coalesce(round(slp - lag(slp, 24) OVER ordered, 2), 0) AS slp_24hr_diff
FROM pressures
WHERE prp <= 10
WINDOW ordered AS (PARTITION BY station ORDER BY obs_date, id)
