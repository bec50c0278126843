-- uses: reports.landed, cleaned
SELECT station, obs_date, source, report_type, wnd, cig, vis, tmp, dew, slp, prp, landed_at
FROM cleaned
WHERE station IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY station, obs_date, source, report_type
    ORDER BY landed_at DESC, slp DESC, tmp DESC, dew DESC, wnd DESC, cig DESC, vis DESC, prp DESC) = 1
