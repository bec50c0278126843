-- uses: month_refreshed
SELECT * FROM month_refreshed
