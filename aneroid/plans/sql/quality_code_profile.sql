-- uses: reports.landed, checked
WITH graded AS (
    SELECT file_year, aa1, unnest(['wnd', 'cig', 'vis', 'tmp', 'dew', 'slp', 'prp']) AS measure,
        unnest([split_part(wnd, ',', 5), split_part(cig, ',', 2), split_part(vis, ',', 2), split_part(tmp, ',', 2),
            split_part(dew, ',', 2), split_part(slp, ',', 2), split_part(aa1, ',', 4)]) AS code,
        unnest([
            round(wnd_number / 10 * 2.23694, 2) BETWEEN 0 AND 250,
            round(cig_number * 0.000621371, 2) BETWEEN 0 AND 14,
            round(vis_number * 0.000621371, 2) BETWEEN 0 AND 100,
            round(tmp_number / 10 * 1.8 + 32, 2) BETWEEN -130 AND 140,
            round(dew_number / 10 * 1.8 + 32, 2) BETWEEN -130 AND 140,
            round(slp_number / 10 * 0.02953, 2) BETWEEN 20 AND 35,
            round(aa1_number / 10 * 0.0393701, 2) BETWEEN 0 AND 10]) AS plausible
    FROM checked
    WHERE wanted AND reason IS NULL)
SELECT file_year, measure, count(*) AS n_values, count(*) FILTER (code IN ('1', '5')) AS n_good,
    count(*) FILTER (code IN ('2', '6')) AS n_suspect, count(*) FILTER (code IN ('3', '7')) AS n_wrong,
    count(*) FILTER (code NOT IN ('1', '2', '3', '5', '6', '7')) AS n_ungraded,
    count(*) FILTER (code IN ('2', '3', '6', '7') AND plausible) AS n_doubtful_in_use
FROM graded
WHERE measure <> 'prp' OR aa1 LIKE '%,%'
GROUP BY file_year, measure
