-- uses: hourly
WITH weather AS (
    SELECT station, obs_hour,
        max(wnd) FILTER (wnd BETWEEN 0 AND 250) AS wnd, max(prp) FILTER (prp BETWEEN 0 AND 10) AS prp
    FROM identified
    WHERE report_type = 'FM-15'
    GROUP BY ALL)
SELECT own.station, own.obs_hour, own.slp,
    round(max(near.slp) FILTER (away = -6) - own.slp, 2) AS fall,
    round(max(near.slp) FILTER (away = 6) - own.slp, 2) AS rise,
    max(wnd) AS peak_wind, round(sum(prp), 2) AS total_prp
FROM (SELECT *, unnest(range(-6, 7)) AS away FROM hourly) own
JOIN (FROM weather LEFT JOIN hourly USING (station, obs_hour)) near
    ON near.station = own.station AND near.obs_hour = own.obs_hour + to_hours(away)
GROUP BY own.station, own.obs_hour, own.slp
HAVING fall >= 0.06 AND rise >= 0.06
    AND own.slp < min(near.slp) FILTER (away < 0) AND own.slp = min(near.slp)
    AND round(min(near.slp) FILTER (abs(away) = 1) - own.slp, 2) <= 0.10
