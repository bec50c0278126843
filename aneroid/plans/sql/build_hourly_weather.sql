-- uses: identified, spikes, stuck_runs
WITH judged AS (
    SELECT *,
        (report_type = 'FM-15', obs_date) AS precedence,
        tmp BETWEEN -130 AND 140 AND EXISTS (
            FROM stuck_runs r
            WHERE r.station = o.station AND measure = 'tmp' AND obs_date BETWEEN first_date AND last_date) AS bad_tmp,
        slp BETWEEN 20 AND 35 AND (id IN (SELECT id FROM spikes) OR EXISTS (
            FROM stuck_runs r
            WHERE r.station = o.station AND measure = 'slp' AND obs_date BETWEEN first_date AND last_date)) AS bad_slp
    FROM (
        FROM identified
        WHERE report_type IN ('FM-12', 'FM-15')
        QUALIFY id = max(id) OVER (PARTITION BY station, obs_date, report_type)) o)
SELECT station, obs_hour, count(*) AS n_reports, count(*) FILTER (bad_tmp) + count(*) FILTER (bad_slp) AS n_faulty,
    arg_max(wnd, precedence) FILTER (wnd BETWEEN 0 AND 250) AS wnd,
    arg_max(cig, precedence) FILTER (cig BETWEEN 0 AND 14) AS cig,
    arg_max(vis, precedence) FILTER (vis BETWEEN 0 AND 100) AS vis,
    arg_max(tmp, precedence) FILTER (tmp BETWEEN -130 AND 140 AND NOT bad_tmp) AS tmp,
    arg_max(dew, precedence) FILTER (dew BETWEEN -130 AND 140) AS dew,
    arg_max(slp, precedence) FILTER (slp BETWEEN 20 AND 35 AND NOT bad_slp) AS slp,
    max(prp) FILTER (prp BETWEEN 0 AND 10 AND report_type = 'FM-15') AS prp
FROM judged
GROUP BY station, obs_hour
