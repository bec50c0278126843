-- uses: new_regions
SELECT * FROM new_regions
