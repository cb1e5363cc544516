"""Jobs: each function takes (spark, data_dir), reads the service tables and returns a DataFrame.

SQL constants beside a job state its result in DuckDB over the same tables,
registered as views under their table names.
"""
