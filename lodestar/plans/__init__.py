"""End-to-end jobs over the rating and survey tables.

Each public job takes ``(spark, tables_dir)`` where ``tables_dir`` is a folder
holding the Parquet tables by name, and returns a DataFrame.  Where a job
must also leave files behind (splits, a model, a stream's output), it writes
them under the session's shared checkpoint folder unless a path is given.
"""
