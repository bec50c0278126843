SELECT station, count(*) AS n_rows,
    count(*) FILTER (step = 1) AS n_no_location, count(*) FILTER (step = 2) AS n_no_region,
    count(*) FILTER (step = 3) AS n_other_type, count(*) FILTER (step = 4) AS n_bad_slp,
    count(*) FILTER (step = 5) AS n_bad_prp, count(*) FILTER (step = 6) AS n_kept
FROM (
    SELECT station,
        CASE WHEN (station IN (SELECT station FROM locations)) IS NOT TRUE THEN 1
            WHEN (station IN (SELECT station FROM locations JOIN regions USING (state))) IS NOT TRUE THEN 2
            WHEN report_type IS DISTINCT FROM 'FM-15' THEN 3
            WHEN (slp BETWEEN 20 AND 35) IS NOT TRUE THEN 4
            WHEN (prp <= 10) IS NOT TRUE THEN 5
            ELSE 6 END AS step
    FROM observations)
GROUP BY station
