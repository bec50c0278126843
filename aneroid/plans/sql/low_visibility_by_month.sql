-- uses: identified, stations
SELECT state, month(obs_hour) AS obs_month, count(*) AS n_hours, count(*) FILTER (vis < 0.62) AS fog_hours,
    count(*) FILTER (vis < 3) AS poor_vis_hours, count(*) FILTER (cig < 0.19) AS low_cloud_hours,
    count(*) FILTER (vis < 3 OR cig < 0.19) / count(*) AS restricted_share
FROM (
    SELECT station, obs_hour,
        min(vis) FILTER (vis BETWEEN 0 AND 100) AS vis, min(cig) FILTER (cig BETWEEN 0 AND 14) AS cig
    FROM identified
    GROUP BY ALL)
JOIN stations USING (station)
WHERE state <> '' AND coalesce(vis, cig) IS NOT NULL
GROUP BY ALL
