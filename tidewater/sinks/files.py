"""Folder sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidewater.session import work_dir


def write_labelled(df: DataFrame, path: str, label_col: str = "label",
                   fmt: str = "parquet", mode: str = "errorifexists") -> None:
    """Write rows to ``path/<label_col>=<value>/``: one sub-folder per output.

    This is how one job sends several results (a main output, a warning
    copy, a late-data side output) to separate labelled destinations in a
    single pass over the data.  ``mode`` is Spark's save mode; by default an
    existing folder is an error, so nothing the caller owns is replaced.
    """
    df.write.mode(mode).partitionBy(label_col).format(fmt).save(path)


def delivered(df: DataFrame, path: str | None, name: str, label: str | None = None,
              folders: str | None = None) -> DataFrame:
    """Write a job's output and return the rows as written.

    They go to ``path``, or to a new folder below the shared working folder,
    where ``label`` names the sub-folder of a side output. ``folders`` is a
    column, the last one, whose values get a sub-folder each; rows are first
    dealt so that small values get one file and large ones several.
    """
    path = path or work_dir(df.sparkSession, name)
    target = f"{path}/label={label}" if label else path
    if folders:
        df.hint("rebalance", folders).write.partitionBy(folders).parquet(target)
    else:
        df.write.parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target)
