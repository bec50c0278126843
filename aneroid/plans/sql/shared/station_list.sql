SELECT *,
    CASE
        WHEN regexp_full_match(lat, ' *[+-]?\d+(\.\d+)? *') IS NOT TRUE THEN 'lat'
        WHEN regexp_full_match(lon, ' *[+-]?\d+(\.\d+)? *') IS NOT TRUE THEN 'lon'
        WHEN regexp_full_match(elev_m, ' *[+-]?\d+(\.\d+)? *') IS NOT TRUE THEN 'elev_m'
        WHEN try_strptime(regexp_extract(begin_date, '^\d{8}$'), '%Y%m%d') IS NULL THEN 'begin_date'
        WHEN try_strptime(regexp_extract(end_date, '^\d{8}$'), '%Y%m%d') IS NULL THEN 'end_date'
    END AS reason
FROM station_history
