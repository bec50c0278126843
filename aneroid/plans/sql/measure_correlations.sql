-- uses: last_loaded
SELECT station, measure, count(*) AS n_pairs,
    CASE WHEN count(DISTINCT slp) > 1 AND count(DISTINCT value) > 1 THEN corr(value, slp) END AS correlation,
    CASE WHEN correlation IS NOT NULL THEN regr_slope(value, slp) END AS slope
FROM (
    SELECT station, slp, unnest(['tmp', 'dew', 'wnd', 'vis', 'prp']) AS measure,
        unnest([tmp, dew, wnd, vis, prp]) AS value,
        unnest([-130, -130, 0, 0, 0]) AS low, unnest([140, 140, 250, 100, 10]) AS high
    FROM last_loaded
    WHERE report_type = 'FM-15' AND slp BETWEEN 20 AND 35)
WHERE value BETWEEN low AND high
GROUP BY station, measure
HAVING count(*) >= 24
