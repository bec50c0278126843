-- uses: changes, places
SELECT *, rank() OVER (PARTITION BY region ORDER BY fall_share DESC) AS region_rank,
    rank() OVER (ORDER BY fall_share DESC) AS overall_rank
FROM (
    SELECT station, region, count(*) AS n_changes, count(*) FILTER (change <= -0.06) / count(*) AS fall_share,
        avg(abs(change)) AS mean_abs_change
    FROM changes JOIN places USING (station)
    WHERE span = 3
    GROUP BY ALL
    HAVING count(*) >= 24)
