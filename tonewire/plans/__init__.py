"""Named queries. Each takes a session and a directory of Parquet tables and returns a DataFrame.

Queries that write data use scratch space under ``spark.checkpoint.dir``; the data directory is
treated as read-only.
"""
