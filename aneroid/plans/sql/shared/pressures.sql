-- uses: identified
SELECT * FROM identified WHERE report_type = 'FM-15' AND slp BETWEEN 20 AND 35
