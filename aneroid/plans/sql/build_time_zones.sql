-- uses: zones
SELECT * FROM zones
