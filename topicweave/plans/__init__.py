"""One function per named query, each taking ``(spark, data_dir)`` and returning a DataFrame.

``data_dir`` is a folder holding the tables as ``<name>.parquet``. Streaming queries run
their stream over the tables with an available-now trigger, in a fresh checkpoint and output
folder under ``spark.checkpoint.dir``, and return the output read back.
"""
