-- uses: stuck_runs
SELECT * FROM stuck_runs
