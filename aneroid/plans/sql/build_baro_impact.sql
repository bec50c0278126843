-- uses: watched_impact
SELECT * FROM watched_impact
