SELECT * EXCLUDE (loaded_at),
    count(*) OVER versions AS n_versions,
    count(DISTINCT CAST([wnd, cig, vis, tmp, dew, slp, prp] AS VARCHAR)) OVER versions > 1 AS conflicting
FROM observations
WINDOW versions AS (
    PARTITION BY station, obs_date, source, report_type, CASE WHEN station IS NULL OR obs_date IS NULL THEN id END)
QUALIFY id = max(id) OVER versions
