-- uses: newest
SELECT * FROM newest
