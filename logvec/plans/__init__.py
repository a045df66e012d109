"""Jobs: each query function takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the raw tables as ``<name>.parquet``. Jobs that must leave
a table behind (vector tables, datasets, quarantines, stream sinks) write it
under a fresh folder beneath ``spark.checkpoint.dir`` and return what they
wrote, read back.
"""
