-- uses: identified
SELECT station, max(obs_date) AS last_seen, count(*) AS n_reports,
    arg_max(o.slp, (obs_date, id)) FILTER (o.slp BETWEEN 20 AND 35) AS slp,
    max(obs_date) FILTER (o.slp BETWEEN 20 AND 35) AS slp_date,
    arg_max(o.tmp, (obs_date, id)) FILTER (o.tmp BETWEEN -130 AND 140) AS tmp,
    max(obs_date) FILTER (o.tmp BETWEEN -130 AND 140) AS tmp_date
FROM identified o
GROUP BY station
