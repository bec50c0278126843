-- uses: new_locations
SELECT * FROM new_locations
