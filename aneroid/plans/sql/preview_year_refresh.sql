-- uses: reports.landed, cleaned
WITH stored AS (
    SELECT station, obs_date, source, report_type, round(COLUMNS('^(wnd|cig|vis|tmp|dew|slp|prp)$'), 2)
    FROM observations WHERE year(obs_date) = 2023),
incoming AS (
    SELECT station, obs_date, source, report_type, wnd, cig, vis, tmp, dew, slp, prp
    FROM cleaned WHERE file_year = 2023 AND year(obs_date) = 2023),
sides AS (
    SELECT station, obs_date, 'old' AS side FROM stored
    UNION ALL SELECT station, obs_date, 'new' FROM incoming
    UNION ALL SELECT station, obs_date, 'same' FROM (FROM incoming INTERSECT ALL FROM stored))
SELECT station, month(obs_date) AS obs_month,
    count(*) FILTER (side = 'old') AS n_old, count(*) FILTER (side = 'new') AS n_new,
    count(*) FILTER (side = 'same') AS n_same, n_old - n_same AS n_removed, n_new - n_same AS n_added
FROM sides
GROUP BY station, obs_month
