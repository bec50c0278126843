-- uses: identified
WITH months AS (
    SELECT station, unnest(generate_series(
        date_trunc('month', min(obs_date)), date_trunc('month', max(obs_date)), INTERVAL 1 MONTH)) AS first_day
    FROM identified
    GROUP BY station)
SELECT m.station, CAST(first_day AS DATE) AS month_start, 24 * day(last_day(first_day)) AS hours_in_month,
    count(DISTINCT obs_hour) AS hours_reported,
    count(DISTINCT obs_hour) FILTER (slp BETWEEN 20 AND 35) AS hours_with_slp,
    hours_reported / hours_in_month AS completeness
FROM months m LEFT JOIN identified o ON o.station = m.station AND date_trunc('month', obs_date) = first_day
GROUP BY m.station, first_day
