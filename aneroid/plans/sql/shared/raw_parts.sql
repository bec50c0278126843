-- Each raw row with its time and the numbers that cleaning needs, null where they cannot be read.
SELECT *,
    CASE WHEN regexp_full_match(obs_date, '\d{4}-\d\d?-\d\d?T\d\d?:\d\d?:\d\d?') AND obs_date NOT LIKE '0000%'
        THEN try_strptime(obs_date, '%Y-%m-%dT%H:%M:%S') END AS obs_time,
    try_cast(regexp_extract(split_part(wnd, ',', 4), '^ *([+-]?\d+(\.\d+)?) *$', 1) AS DOUBLE) AS wnd_number,
    try_cast(regexp_extract(split_part(cig, ',', 1), '^ *([+-]?\d+(\.\d+)?) *$', 1) AS DOUBLE) AS cig_number,
    try_cast(regexp_extract(split_part(vis, ',', 1), '^ *([+-]?\d+(\.\d+)?) *$', 1) AS DOUBLE) AS vis_number,
    try_cast(regexp_extract(split_part(tmp, ',', 1), '^ *([+-]?\d+(\.\d+)?) *$', 1) AS DOUBLE) AS tmp_number,
    try_cast(regexp_extract(split_part(dew, ',', 1), '^ *([+-]?\d+(\.\d+)?) *$', 1) AS DOUBLE) AS dew_number,
    try_cast(regexp_extract(split_part(slp, ',', 1), '^ *([+-]?\d+(\.\d+)?) *$', 1) AS DOUBLE) AS slp_number,
    CASE WHEN contains(aa1, ',')
        THEN try_cast(regexp_extract(split_part(aa1, ',', 2), '^ *([+-]?\d+(\.\d+)?) *$', 1) AS DOUBLE)
        ELSE 0 END AS aa1_number
FROM reports
