-- uses: readings
WITH numbered AS (
    SELECT station, obs_date, row_number() OVER (PARTITION BY station ORDER BY obs_date, id) AS n FROM readings),
spans AS (
    SELECT later.station, n_back, epoch_us(later.obs_date) - epoch_us(earlier.obs_date) AS span
    FROM (SELECT *, unnest([3, 6, 24]) AS n_back FROM numbered) later
    JOIN numbered earlier ON earlier.station = later.station AND earlier.n = later.n - n_back)
SELECT station, n_back, count(*) AS n_diffs,
    count(*) FILTER (abs(span - n_back * 3600e6) <= 1800e6) / count(*) AS as_named_share,
    min(span) / 3600e6 AS min_hours, avg(span) / 3600e6 AS mean_hours, max(span) / 3600e6 AS max_hours
FROM spans
GROUP BY station, n_back
