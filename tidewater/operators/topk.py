"""Top-k values per key: over all rows, and running after every row."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.scan import BUCKET_COL, add_order_buckets, bucket_count


def top_k_values(df: DataFrame, key: str, value: str, k: int = 3) -> DataFrame:
    """Per key, the ``k`` largest values in descending order, duplicates kept.

    ``row_number() <= k`` is planned as a window group limit: each task
    keeps at most k rows per key before the shuffle, so the list gathered
    per key has at most k entries.
    """
    w = Window.partitionBy(key).orderBy(F.col(value).desc())
    best = df.where(F.col(value).isNotNull()).withColumn("_rn", F.row_number().over(w)) \
        .where(F.col("_rn") <= k)
    return best.groupBy(key).agg(
        F.sort_array(F.collect_list(value), asc=False).alias("top_vc"))


def _with_top(df: DataFrame, part: list[str], order: list[str], value: str, k: int, name: str) -> DataFrame:
    """Add array ``name``: the ``k`` largest values up to each row of a partition.

    The j-th largest so far obeys ``m_j(i) = max over i' <= i of
    min(v(i'), m_(j-1)(i' - 1))`` - each level is a running maximum of the
    value capped by the previous level's value before the row.  All levels
    follow from one sort, and no list of a partition is ever gathered.
    """
    earlier = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    capped, levels = F.col(value), []
    for j in range(1, k + 1):
        df = df.withColumn(f"_c{j}", capped).withColumn(f"_before{j}", F.max(f"_c{j}").over(earlier))
        levels.append(F.greatest(f"_before{j}", f"_c{j}"))
        capped = F.when(F.col(f"_before{j}").isNotNull(), F.least(F.col(value), F.col(f"_before{j}")))
    top = F.filter(F.array(*levels), lambda x: x.isNotNull())
    return df.withColumn(name, top).drop(*[f"{c}{j}" for c in ("_c", "_before") for j in range(1, k + 1)])


def running_top_k(df: DataFrame, key: str, order: str, value: str, k: int = 3,
                  bounds_from: DataFrame | None = None) -> DataFrame:
    """Add ``top_vc``: the ``k`` largest values among this row and the key's
    earlier rows, descending, duplicates kept.

    The rows of a key are cut into ranges of ``order``.  Each range has its own
    running values; the largest values of all earlier ranges, at most ``k`` per
    range, are then joined to them once.
    """
    cut = add_order_buckets(df, order, bounds_from=bounds_from)
    if bucket_count(cut) == 1:
        return _with_top(cut.drop(BUCKET_COL), [key], [order], value, k, "top_vc")
    part = [key, BUCKET_COL]
    local = _with_top(cut, part, [order], value, k, "_top")
    best = local.groupBy(*part).agg(F.max_by("_top", order).alias("_best")) \
        .select(*part, F.posexplode("_best").alias("_pos", "_value"))
    upto = _with_top(best, [key], [BUCKET_COL, "_pos"], "_value", k, "_upto") \
        .groupBy(*part).agg(F.max_by("_upto", "_pos").alias("_upto"))
    before = upto.select(F.col(key).alias("_key"), F.col(BUCKET_COL).alias("_range"),
                         F.lag("_upto").over(Window.partitionBy(key).orderBy(BUCKET_COL)).alias("_carry"))
    both = F.concat("_top", F.coalesce("_carry", F.array().cast(df.select(F.array(value)).schema[0].dataType)))
    return local.join(before, F.col(key).eqNullSafe(F.col("_key")) & (F.col(BUCKET_COL) == F.col("_range")), "left") \
        .withColumn("top_vc", F.slice(F.sort_array(both, asc=False), 1, k)) \
        .drop("_top", "_key", "_range", "_carry", BUCKET_COL)
