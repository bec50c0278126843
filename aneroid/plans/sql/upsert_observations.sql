-- uses: newest
SELECT * EXCLUDE (landed_at),
    CASE WHEN EXISTS (
        FROM observations o
        WHERE o.station = n.station AND o.obs_date = n.obs_date AND o.report_type = n.report_type
            AND o.source IS NOT DISTINCT FROM n.source) THEN 'updated' ELSE 'inserted' END AS action
FROM newest n
UNION ALL
SELECT o.* EXCLUDE (id, loaded_at), 'kept'
FROM observations o
ANTI JOIN newest n ON o.station = n.station AND o.obs_date = n.obs_date AND o.report_type = n.report_type
    AND o.source IS NOT DISTINCT FROM n.source
