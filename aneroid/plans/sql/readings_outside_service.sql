-- uses: identified
SELECT station, year(obs_date) AS obs_year, count(*) FILTER (outside) AS n_outside, count(*) AS n_rows,
    min(obs_date) FILTER (outside) AS first_date, max(obs_date) FILTER (outside) AS last_date
FROM (
    SELECT *,
        NOT EXISTS (
            FROM locations l
            WHERE l.station = o.station AND coalesce(obs_day >= CAST(begin_date AS DATE), true)
                AND coalesce(obs_day <= CAST(end_date AS DATE), true)) AS outside
    FROM identified o
    WHERE station IN (SELECT station FROM locations))
GROUP BY ALL
HAVING n_outside > 0
