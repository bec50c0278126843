-- uses: identified
SELECT *,
    (SELECT count(DISTINCT obs_date) FROM identified o
        WHERE o.station = g.station AND report_type = 'FM-12' AND obs_date > gap_start AND obs_date < gap_end
    ) AS n_synoptic
FROM (
    SELECT station, lag(obs_date) OVER (PARTITION BY station ORDER BY obs_date) AS gap_start, obs_date AS gap_end,
        (epoch_us(gap_end) - epoch_us(gap_start)) / 3600e6 AS gap_hours
    FROM identified
    WHERE report_type = 'FM-15'
    QUALIFY gap_hours > 2) g
