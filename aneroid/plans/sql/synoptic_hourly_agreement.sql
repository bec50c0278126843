-- uses: pressures
SELECT station, count(*) AS n_synoptic, count(difference) AS n_matched,
    count(*) FILTER (difference > 0.03) AS n_disagree,
    avg(difference) AS mean_abs_diff, max(difference) AS max_abs_diff
FROM (
    SELECT s.station, abs(round(s.slp - r.slp, 2)) AS difference
    FROM identified s
    LEFT JOIN pressures r ON r.station = s.station
        AND r.obs_date BETWEEN s.obs_date - INTERVAL 30 MINUTE AND s.obs_date + INTERVAL 30 MINUTE
    WHERE s.report_type = 'FM-12' AND s.slp BETWEEN 20 AND 35
    QUALIFY row_number() OVER (
        PARTITION BY s.id ORDER BY abs(epoch_us(r.obs_date) - epoch_us(s.obs_date)), r.obs_date, r.id DESC) = 1)
GROUP BY station
