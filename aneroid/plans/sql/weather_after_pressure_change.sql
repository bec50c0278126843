-- uses: changes, places
WITH aftermaths AS (
    SELECT c.station, c.obs_hour, change, count(*) FILTER (prp > 0 AND prp <= 10) > 0 AS rained,
        max(wnd) FILTER (wnd BETWEEN 0 AND 250) AS peak_wind
    FROM (SELECT *, obs_hour + to_hours(unnest(range(1, 7))) AS later FROM changes WHERE span = 3) c
    JOIN identified o ON o.station = c.station AND o.obs_hour = later AND report_type = 'FM-15'
    GROUP BY c.station, c.obs_hour, change)
SELECT region,
    CASE WHEN change <= -0.06 THEN 'falling_fast' WHEN change <= -0.02 THEN 'falling' WHEN change < 0.02 THEN 'steady'
        WHEN change < 0.06 THEN 'rising' ELSE 'rising_fast' END AS tendency,
    count(*) AS n_hours, avg(CAST(rained AS INT)) AS rain_share, avg(peak_wind) AS mean_peak_wind
FROM aftermaths JOIN places USING (station)
GROUP BY ALL
