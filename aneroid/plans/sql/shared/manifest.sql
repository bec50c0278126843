SELECT file_path, is_station_file,
    CASE WHEN is_station_file THEN steps[1] END AS file_year,
    CASE WHEN is_station_file THEN split_part(steps[2], '.', 1) END AS station
FROM (
    SELECT file_path, string_split(file_path, '/') AS steps,
        len(steps) = 2 AND length(steps[1]) = 4 AND split_part(steps[2], '.', 2) = 'csv' AS is_station_file
    FROM (SELECT DISTINCT file_path FROM station_file_lines))
