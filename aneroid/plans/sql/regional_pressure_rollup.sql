-- uses: readings, places
SELECT rdg_year,
    CASE grouping(region, sub_region, state) WHEN 0 THEN 'state' WHEN 1 THEN 'sub_region' WHEN 3 THEN 'region'
        ELSE 'all' END AS level,
    region, sub_region, state, count(DISTINCT station) AS n_stations, count(*) AS n_readings, avg(slp) AS mean_slp,
    min(slp_24hr_diff) AS min_diff, count(*) FILTER (slp_24hr_diff <= -0.20) AS n_drops
FROM (SELECT *, year(obs_date) AS rdg_year FROM readings JOIN places USING (station))
GROUP BY rdg_year, ROLLUP (region, sub_region, state)
