-- uses: manifest
SELECT * FROM manifest
