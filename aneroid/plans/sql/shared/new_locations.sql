-- uses: station_list
SELECT concat(usaf, CASE WHEN length(wban) = 4 THEN '0' END, wban) AS station,
    usaf, wban, station_name, ctry, state, icao,
    try_cast(lat AS DOUBLE) AS lat,
    try_cast(lon AS DOUBLE) AS lon,
    CAST(round(try_cast(elev_m AS DECIMAL(28, 10)) * 3.28084, 2) AS DOUBLE) AS elevation,
    try_strptime(begin_date, '%Y%m%d') AS begin_date,
    try_strptime(end_date, '%Y%m%d') AS end_date
FROM station_list
WHERE reason IS NULL
