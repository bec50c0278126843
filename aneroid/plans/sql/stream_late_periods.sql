-- uses: reports.landed, checked
SELECT year(obs_time) AS obs_year, month(obs_time) AS obs_month, count(*) AS n_rows,
    count(*) FILTER (landed_at > obs_time + INTERVAL 6 HOUR) AS n_late,
    count(*) FILTER (date_trunc('month', landed_at) > obs_time) AS n_after_month,
    max(landed_at) AS last_landed,
    bool_or(landed_at >= date_trunc('month', obs_time) + INTERVAL 1 MONTH + INTERVAL 24 HOUR) AS needs_refresh
FROM checked
WHERE wanted AND obs_time IS NOT NULL
GROUP BY ALL
