-- uses: reports.landed, cleaned
WITH timely AS (
    SELECT station, date_trunc('hour', obs_date) AS obs_hour, slp
    FROM cleaned
    WHERE report_type = 'FM-15' AND station IS NOT NULL AND slp BETWEEN 20 AND 35
        AND landed_at <= obs_date + INTERVAL 6 HOUR
    QUALIFY row_number() OVER (PARTITION BY station, obs_hour ORDER BY obs_date DESC, slp) = 1),
falling AS (
    SELECT h.*, round(h.slp - p.slp, 2) AS change_3h
    FROM timely h JOIN timely p ON p.station = h.station AND p.obs_hour = h.obs_hour - INTERVAL 3 HOUR
    WHERE change_3h <= -0.06)
SELECT h.* FROM falling h ANTI JOIN falling p ON p.station = h.station AND p.obs_hour = h.obs_hour - INTERVAL 1 HOUR
