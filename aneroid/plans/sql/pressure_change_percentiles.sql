-- uses: changes, places
SELECT region, obs_month, n AS n_changes,
    sorted[(n + 99) // 100] AS p01, sorted[(n * 5 + 99) // 100] AS p05, sorted[(n * 50 + 99) // 100] AS p50,
    sorted[(n * 95 + 99) // 100] AS p95, sorted[(n * 99 + 99) // 100] AS p99
FROM (
    SELECT region, month(obs_hour) AS obs_month, count(*) AS n, list(change ORDER BY change) AS sorted
    FROM changes JOIN places USING (station)
    WHERE span = 24
    GROUP BY ALL)
