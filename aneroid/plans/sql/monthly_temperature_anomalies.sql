-- uses: last_loaded
WITH months AS (
    SELECT station, year(obs_day) AS obs_year, month(obs_day) AS obs_month, count(*) AS n_days, avg(tmp) AS mean_tmp
    FROM (SELECT station, obs_day, avg(tmp) AS tmp FROM last_loaded WHERE tmp BETWEEN -130 AND 140 GROUP BY ALL)
    GROUP BY ALL)
SELECT m.*, avg(m.mean_tmp) OVER same_month AS normal_tmp,
    CASE WHEN count(*) OVER same_month > 1 THEN m.mean_tmp - normal_tmp END AS anomaly,
    m.mean_tmp - p.mean_tmp AS vs_last_year
FROM months m LEFT JOIN months p ON p.station = m.station AND p.obs_month = m.obs_month AND p.obs_year = m.obs_year - 1
WINDOW same_month AS (PARTITION BY m.station, m.obs_month)
