-- uses: file_fields
SELECT
    nullif(fields[list_position(names, 'STATION')], '') AS station,
    nullif(fields[list_position(names, 'DATE')], '') AS obs_date,
    nullif(fields[list_position(names, 'SOURCE')], '') AS source,
    nullif(fields[list_position(names, 'REPORT_TYPE')], '') AS report_type,
    nullif(fields[list_position(names, 'WND')], '') AS wnd,
    nullif(fields[list_position(names, 'CIG')], '') AS cig,
    nullif(fields[list_position(names, 'VIS')], '') AS vis,
    nullif(fields[list_position(names, 'TMP')], '') AS tmp,
    nullif(fields[list_position(names, 'DEW')], '') AS dew,
    nullif(fields[list_position(names, 'SLP')], '') AS slp,
    nullif(fields[list_position(names, 'AA1')], '') AS aa1,
    file_year,
    file_path
FROM file_fields
WHERE NOT skipped AND NOT broken AND list_has_all(names, ['STATION', 'DATE'])
