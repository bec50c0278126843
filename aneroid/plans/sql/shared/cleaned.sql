-- uses: checked
SELECT * REPLACE (
        obs_time AS obs_date,
        round(wnd_number / 10 * 2.23694, 2) AS wnd,
        round(cig_number * 0.000621371, 2) AS cig,
        round(vis_number * 0.000621371, 2) AS vis,
        round(tmp_number / 10 * 1.8 + 32, 2) AS tmp,
        round(dew_number / 10 * 1.8 + 32, 2) AS dew,
        round(slp_number / 10 * 0.02953, 2) AS slp),
    round(aa1_number / 10 * 0.0393701, 2) AS prp
FROM checked
WHERE wanted AND reason IS NULL
