-- uses: load_counts
SELECT * FROM load_counts
