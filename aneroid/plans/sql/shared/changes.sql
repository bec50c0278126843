-- uses: hourly
SELECT later.*, span, round(later.slp - earlier.slp, 2) AS change
FROM (SELECT *, unnest([3, 6, 24]) AS span FROM hourly) earlier
JOIN hourly later ON later.station = earlier.station AND later.obs_hour = earlier.obs_hour + to_hours(span)
