SELECT station, obs_date, report_type,
    nullif(n[1], 999) AS wind_deg, nullif(n[2], 9999) / 10 AS wind_ms,
    nullif(n[3], 99999) AS ceiling_m, nullif(n[4], 999999) AS visibility_m,
    nullif(n[5], 9999) / 10 AS tmp_c, nullif(n[6], 9999) / 10 AS dew_c, nullif(n[7], 99999) / 10 AS slp_hpa,
    nullif(n[8], 99) AS prp_hours, nullif(n[9], 9999) / 10 AS prp_mm,
    list_has_any([split_part(field, ',', 2) FOR field IN [tmp, dew, slp]], ['2', '3', '6', '7']) AS suspect
FROM (
    SELECT *,
        [try_cast(regexp_extract(part, '^ *([+-]?\d+(\.\d+)?) *$', 1) AS DOUBLE) FOR part IN [
            split_part(wnd, ',', 1), split_part(wnd, ',', 4), split_part(cig, ',', 1), split_part(vis, ',', 1),
            split_part(tmp, ',', 1), split_part(dew, ',', 1), split_part(slp, ',', 1),
            split_part(aa1, ',', 1), split_part(aa1, ',', 2)]] AS n
    FROM raw_observations)
