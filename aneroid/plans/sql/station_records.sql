-- uses: identified
WITH candidates AS (
    SELECT station, obs_date, unnest(['lowest_tmp', 'highest_tmp']) AS record_kind, tmp AS record_value
    FROM identified WHERE tmp BETWEEN -130 AND 140
    UNION ALL
    SELECT station, obs_date, unnest(['lowest_slp', 'highest_slp']), slp FROM identified WHERE slp BETWEEN 20 AND 35
    UNION ALL
    SELECT station, obs_date, 'highest_wnd', wnd FROM identified WHERE wnd BETWEEN 0 AND 250
    UNION ALL
    SELECT station, obs_date, 'highest_prp', prp FROM identified WHERE prp BETWEEN 0 AND 10 AND report_type = 'FM-15')
SELECT station, record_kind, record_value, min(obs_date) AS first_date, max(obs_date) AS last_date,
    count(DISTINCT obs_date) AS n_times
FROM (
    FROM candidates
    QUALIFY rank() OVER (
        PARTITION BY station, record_kind ORDER BY if(record_kind LIKE 'lowest%', record_value, -record_value)) = 1)
GROUP BY ALL
