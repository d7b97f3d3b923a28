"""Physical layout of rows: co-locate by key, or spread evenly."""

from __future__ import annotations

from pyspark.sql import DataFrame


def _n(df: DataFrame, n: int | None) -> int:
    if n:
        return n
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def by_key(df: DataFrame, keys: list[str], n: int | None = None) -> DataFrame:
    """Hash-partition so all rows with equal keys share one partition; the
    rows themselves are unchanged."""
    return df.repartition(_n(df, n), *keys)


def even_spread(df: DataFrame, n: int | None = None) -> DataFrame:
    """Round-robin repartition: partition sizes differ by at most one row per
    input partition, whatever the key skew."""
    return df.repartition(_n(df, n))
