-- uses: year_refreshed, month_refreshed
WITH times AS (
    SELECT obs_date, false AS is_after FROM observations
    UNION ALL SELECT obs_date, true FROM year_refreshed WHERE year(obs_date) = 2023
    UNION ALL SELECT obs_date, true FROM month_refreshed WHERE year(obs_date) IS DISTINCT FROM 2023)
SELECT 'observations' AS table_name, year(obs_date) AS period_year, month(obs_date) AS period_month,
    count(*) FILTER (NOT is_after) AS n_before, count(*) FILTER (is_after) AS n_after, n_after AS n_stored
FROM times
GROUP BY period_year, period_month
UNION ALL
SELECT 'raw_observations', file_year, NULL, count(*), count(*), count(*) FROM raw_observations GROUP BY file_year
