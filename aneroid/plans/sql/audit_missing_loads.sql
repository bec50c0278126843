-- uses: manifest
SELECT file_path, file_year, station, count(*) OVER () AS total_missing
FROM manifest m
WHERE is_station_file
    AND NOT EXISTS (FROM observations o WHERE o.station = m.station AND CAST(year(o.obs_date) AS VARCHAR) = m.file_year)
