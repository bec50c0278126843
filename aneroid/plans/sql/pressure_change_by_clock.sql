-- uses: readings
WITH baselines AS (
    SELECT r.id, span, arg_max(b.slp, (b.obs_date, b.id)) AS baseline
    FROM (SELECT *, unnest([3, 6, 24]) AS span FROM readings) r
    JOIN (SELECT *, obs_hour + to_hours(unnest([0, 1])) AS near_hour FROM readings) b
        ON b.station = r.station AND near_hour = r.obs_hour - to_hours(span)
    WHERE b.obs_date <= r.obs_date - to_hours(span) AND b.obs_date > r.obs_date - to_hours(span + 1)
    GROUP BY ALL)
SELECT id, station, obs_date, slp,
    round(slp - max(baseline) FILTER (span = 3), 2) AS change_3h,
    round(slp - max(baseline) FILTER (span = 6), 2) AS change_6h,
    round(slp - max(baseline) FILTER (span = 24), 2) AS change_24h
FROM readings LEFT JOIN baselines USING (id)
GROUP BY id, station, obs_date, slp
