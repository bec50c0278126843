SELECT obs_year, report_type, measure, count(*) AS n_rows,
    count(*) FILTER (value IS NULL OR NOT isfinite(value)) AS n_null, count(*) FILTER (value = code) AS n_coded,
    min(value) FILTER (isfinite(value) AND value <> code) AS min_value,
    max(value) FILTER (isfinite(value) AND value <> code) AS max_value,
    avg(value) FILTER (isfinite(value) AND value <> code) AS mean_value
FROM (
    SELECT year(obs_date) AS obs_year, report_type,
        unnest(['wnd', 'cig', 'vis', 'tmp', 'dew', 'slp', 'prp']) AS measure,
        unnest([wnd, cig, vis, tmp, dew, slp, prp]) AS value,
        unnest([2236.72, 62.14, 621.37, 1831.82, 1831.82, 295.3, 39.37]) AS code
    FROM observations)
GROUP BY ALL
