-- uses: reports.in_files
SELECT * EXCLUDE (file_year, file_path) FROM reports WHERE file_year = 2024
