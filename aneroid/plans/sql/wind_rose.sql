WITH winds AS (
    SELECT station, try_cast(split_part(wnd, ',', 1) AS DOUBLE) AS direction,
        try_cast(split_part(wnd, ',', 4) AS DOUBLE) AS speed, speed / 10 * 2.23694 AS mph
    FROM raw_observations
    WHERE station IS NOT NULL AND report_type IN ('FM-12', 'FM-15')
        AND regexp_full_match(split_part(wnd, ',', 1), '\d+') AND regexp_full_match(split_part(wnd, ',', 4), '\d+'))
SELECT station,
    CASE WHEN speed = 0 THEN 'CALM' WHEN direction > 360 THEN 'VAR'
        ELSE ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW', 'N'][CAST(round(direction / 45) AS INT) + 1] END AS sector,
    CASE WHEN mph < 5 THEN 0 WHEN mph < 15 THEN 1 WHEN mph < 25 THEN 2 ELSE 3 END AS speed_class,
    count(*) AS n_reports, count(*) / sum(count(*)) OVER (PARTITION BY station) AS share
FROM winds
WHERE speed <> 9999
GROUP BY station, sector, speed_class
