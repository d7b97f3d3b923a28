"""Ready-made jobs.  Each takes ``(spark, tables_dir)`` - a folder holding the
event tables as ``<name>.parquet`` - and returns the result DataFrame."""
