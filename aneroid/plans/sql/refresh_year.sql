-- uses: year_refreshed
SELECT * FROM year_refreshed
