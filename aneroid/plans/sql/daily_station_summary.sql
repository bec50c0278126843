-- uses: last_loaded
WITH rain AS (
    SELECT station, obs_day, sum(prp) AS prp_total
    FROM (
        SELECT station, obs_day, obs_hour, max(prp) AS prp
        FROM last_loaded WHERE report_type = 'FM-15' AND prp BETWEEN 0 AND 10 GROUP BY ALL)
    GROUP BY ALL),
days AS (
    SELECT station, obs_day, count(*) AS n_reports,
        min(tmp) FILTER (tmp BETWEEN -130 AND 140) AS tmp_min, max(tmp) FILTER (tmp BETWEEN -130 AND 140) AS tmp_max,
        min(slp) FILTER (slp BETWEEN 20 AND 35) AS slp_min, max(slp) FILTER (slp BETWEEN 20 AND 35) AS slp_max,
        avg(slp) FILTER (slp BETWEEN 20 AND 35) AS slp_mean, max(wnd) FILTER (wnd BETWEEN 0 AND 250) AS wnd_max
    FROM last_loaded
    GROUP BY ALL)
SELECT *,
    CASE WHEN tmp_min IS NOT NULL THEN round(greatest(65 - (tmp_min + tmp_max) / 2, 0), 3) END AS heating_degrees,
    CASE WHEN tmp_min IS NOT NULL THEN round(greatest((tmp_min + tmp_max) / 2 - 65, 0), 3) END AS cooling_degrees
FROM days LEFT JOIN rain USING (station, obs_day)
