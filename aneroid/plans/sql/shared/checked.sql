-- uses: raw_parts
SELECT *,
    coalesce(report_type IN ('FM-12', 'FM-15'), false) AS wanted,
    CASE WHEN obs_time IS NULL THEN 'obs_date' WHEN wnd_number IS NULL THEN 'wnd' WHEN cig_number IS NULL THEN 'cig'
        WHEN vis_number IS NULL THEN 'vis' WHEN tmp_number IS NULL THEN 'tmp' WHEN dew_number IS NULL THEN 'dew'
        WHEN slp_number IS NULL THEN 'slp' WHEN aa1_number IS NULL THEN 'aa1' END AS reason
FROM raw_parts
