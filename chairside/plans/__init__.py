"""End-to-end jobs. Each public job takes (spark, data_dir) and returns a DataFrame.

``data_dir`` is the folder holding the input tables as ``<name>.parquet``.
Jobs that must persist results write to a fresh folder under the session's
``spark.checkpoint.dir`` and never to the folder they read.
"""
