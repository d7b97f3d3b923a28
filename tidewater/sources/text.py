"""Text sources: files of lines, and folders of lines arriving as a stream.

Plain text carries no arrival position, so these readers suit
order-insensitive work (word counts, parsing); order-dependent jobs need a
table with an arrival column.  A streamed line is stamped with its
processing time on arrival (``arrival_ts``), which makes processing-time
windows replayable from the stored stamp.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _lines(reader, path: str) -> DataFrame:
    """Lines that only a line feed ends; a carriage return right before it goes."""
    return reader.option("lineSep", "\n").text(path).select(F.regexp_replace("value", r"\r\z", "").alias("line"))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a text file or folder (local, HDFS or object store) as ``line``."""
    return _lines(spark.read, path)


def stream_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
                 ) -> DataFrame:
    """Lines of text files as they land in ``folder``, with ``arrival_ts``."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _lines(reader, folder).withColumn("arrival_ts", F.current_timestamp())
