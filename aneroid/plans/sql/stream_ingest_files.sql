-- uses: reports.in_files
SELECT * EXCLUDE (file_path) FROM reports
