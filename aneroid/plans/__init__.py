"""Entry points for every job and analysis. Each is called as `function(spark, data_dir)` and returns a DataFrame.

`data_dir` is a directory of `<table>.parquet` inputs or a warehouse. It is never modified: jobs run in a temporary
warehouse in scratch storage, seeded with those tables without copying them. To modify a real warehouse, call the
functions in `aneroid.jobs` and `aneroid.streaming`, or use the command line.
"""
