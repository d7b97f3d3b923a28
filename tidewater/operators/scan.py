"""Ordered scans: running aggregates that stay balanced under hot keys.

A running value per key ("sum of vc so far for this sensor") is usually
written as a window function partitioned by the key.  That puts every row
of a key into one task, and a key that holds a third of the data then
holds a third of the job.  ``ordered_scan`` splits the order column into
ranges (quantile buckets) and computes the scan in two levels:

1. inside each (key, bucket) group, an ordinary window over the rows;
2. per (key, bucket), one total row: the running value at the bucket's
   last row, taken from the output of step 1 (so both branches share one
   shuffle of the input and the input is read once); a
   window over those totals - only as many rows per key as there are
   buckets - gives the carry from all earlier buckets, which is joined back
   on (key, bucket).

Both levels are plain Spark windows, aggregates and an equi-join, so the
plan stays inside whole-stage code generation and a hot key is spread
over as many tasks as it has buckets.  Any associative, commutative
aggregate works: ``sum``, ``max`` and ``min`` (also over structs, which is
how "the previous row" and "the best row so far" are expressed).

Scans run forwards (prefix) or backwards (suffix) and include or exclude
the current row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_COL = "_scan_bucket"

_AGG = {"sum": F.sum, "max": F.max, "min": F.min}


@dataclass(frozen=True)
class Scan:
    """One running value: output column ``name`` = ``op`` of ``expr`` so far."""

    name: str
    op: str
    expr: Column


ROWS_PER_BUCKET = 1_000_000
MAX_KNOTS = 64
MAX_BROADCAST_BUCKETS = 100_000
_META = "tidewater.buckets"


def _conf_int(df: DataFrame, key: str) -> int | None:
    value = df.sparkSession.conf.get(key, None)
    try:
        return max(1, int(value)) if value is not None else None
    except ValueError:
        return None


def rows_per_bucket(df: DataFrame) -> int:
    """How many rows of a key one task should scan at most."""
    return _conf_int(df, "tidewater.scan.rowsPerBucket") or ROWS_PER_BUCKET


def bucket_count(df: DataFrame, bucket_col: str = BUCKET_COL) -> int | None:
    """The bucket count recorded on ``bucket_col`` by ``add_order_buckets``."""
    if bucket_col not in df.columns:
        return None
    return df.schema[bucket_col].metadata.get(_META)


def _one_bucket(df: DataFrame, bucket_col: str) -> DataFrame:
    return df.withColumn(bucket_col, F.lit(0).alias(bucket_col, metadata={_META: 1}))


def busy_keys(df: DataFrame, keys: list[str]) -> DataFrame | None:
    """The keys with more rows than one task should scan, or None without any.

    There is at most one per ``rows_per_bucket`` rows, so they fit the driver.
    """
    found = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")) \
        .where(F.col("_rows") > rows_per_bucket(df)).select(*keys)
    rows = found.collect()
    return F.broadcast(df.sparkSession.createDataFrame(rows, found.schema)) if rows else None


def split_by_keys(df: DataFrame, chosen: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """The rows of the ``chosen`` keys, and all others; a null key is a key."""
    named = chosen.select(*[F.col(k).alias(f"_busy_{k}") for k in keys])
    same = [F.col(k).eqNullSafe(F.col(f"_busy_{k}")) for k in keys]
    return tuple(df.join(F.broadcast(named), same, how) for how in ("left_semi", "left_anti"))


def add_order_buckets(df: DataFrame, order_col: str, n_buckets: int | None = None,
                      bucket_col: str = BUCKET_COL, rel_error: float = 0.001,
                      bounds_from: DataFrame | None = None) -> DataFrame:
    """Add ``bucket_col``: a monotone range bucket of numeric ``order_col``.

    One aggregate over the order column gives the row count and up to 64
    approximate quantiles (with the minimum and maximum); only these numbers
    reach the driver.  The bucket count is ``n_buckets``, else the
    ``tidewater.scan.buckets`` setting, else one bucket per
    ``tidewater.scan.rowsPerBucket`` rows (default one million), so a key
    holding a third of a huge table is cut into pieces of bounded size and a
    small input gets a single bucket.  The count is recorded in the column's
    metadata so ``ordered_scan`` can skip the carry step for one bucket; an
    unkeyed scan of fewer rows than one bucket holds is then an ordinary
    single-partition window, the cheapest plan at that size.

    The quantiles are knots; a value's knot interval is found by a balanced
    tree of comparisons (depth 6) and the interval is split linearly into
    equal sub-ranges, so any number of buckets costs a few comparisons per
    row and buckets hold similar row counts whatever the value distribution
    (outliers such as a zero time or a clock a year ahead do not squeeze the
    real data into one bucket).  Only monotonicity matters for correctness:
    a smaller order value never lands in a later bucket.

    ``bounds_from`` computes count and knots on another DataFrame holding
    the same column - typically the raw table ``df`` was derived from - so
    they come from a cheap column scan instead of re-running an expensive
    plan.  Any knots keep the scan correct; they only steer the balance.
    """
    if n_buckets == 1:
        return _one_bucket(df, bucket_col)
    source = bounds_from if bounds_from is not None else df
    probs = [i / MAX_KNOTS for i in range(MAX_KNOTS + 1)]
    stats = source.agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col(order_col).cast("double"), probs,
                            int(1 / rel_error)).alias("q")).first()
    rows, qs = stats["n"], stats["q"] or []
    n = n_buckets or _conf_int(df, "tidewater.scan.buckets")
    if n is None:
        n = max(1, -(-rows // rows_per_bucket(df)))
    knots_wanted = min(n, MAX_KNOTS)
    picks = sorted({round(i * MAX_KNOTS / knots_wanted) for i in range(knots_wanted + 1)})
    knots = sorted(set(qs[i] for i in picks if i < len(qs) and qs[i] is not None))
    if n <= 1 or len(knots) < 2:
        return _one_bucket(df, bucket_col)
    intervals = len(knots) - 1
    sub = -(-n // intervals)
    value = F.col(order_col).cast("double")
    inner = knots[1:-1]

    def pick(lo: int, hi: int) -> Column:
        # interval index among lo..hi, separated by inner[lo..hi-1]
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(value < F.lit(inner[mid]), pick(lo, mid)).otherwise(pick(mid + 1, hi))

    idx = pick(0, intervals - 1)
    lows, highs = list(knots[:-1]), list(knots[1:])
    if intervals >= 3:
        # The two outer intervals reach the minimum and maximum, where stray
        # values (a zero time, a far-future clock) would stretch a linear
        # split.  Split them with the width of their inner neighbour instead;
        # strays then share the outermost sub-range.
        lows[0] = knots[1] - (knots[2] - knots[1])
        highs[-1] = knots[-2] + (knots[-2] - knots[-3])
    lows = F.array(*[F.lit(k) for k in lows])
    highs = F.array(*[F.lit(k) for k in highs])
    lo_v, hi_v = F.element_at(lows, idx + 1), F.element_at(highs, idx + 1)
    frac = (value - lo_v) / (hi_v - lo_v)
    within = F.least(F.greatest(F.floor(frac * F.lit(sub)), F.lit(0)), F.lit(sub - 1))
    bucket = (idx * F.lit(sub) + within).cast("int")
    return df.withColumn(bucket_col, bucket.alias(bucket_col, metadata={_META: intervals * sub}))


def ordered_scan(df: DataFrame, keys: list[str], order: list[str], scans: list[Scan], *,
                 reverse: bool = False, inclusive: bool = True,
                 n_buckets: int | None = None, null_safe: bool = False,
                 bucket_col: str = BUCKET_COL) -> DataFrame:
    """Add one column per ``Scan``: its aggregate over the key's rows so far.

    ``order`` lists the ordering columns; the first one must be numeric and
    is the one split into buckets.  With ``reverse`` the scan runs from the
    last row backwards ("rows after this one").  With ``inclusive=False``
    the current row is left out ("rows before this one").  Rows that tie on
    every order column are scanned in an unspecified order, so give a
    unique tie-breaker where that matters.  ``null_safe`` makes null keys
    form their own group.  A ``bucket_col`` already present is reused,
    which lets several scans over the same rows share one bucketing.
    """
    keep_bucket = bucket_col in df.columns
    if not keep_bucket:
        df = add_order_buckets(df, order[0], n_buckets, bucket_col)
    if n_buckets is None:
        n_buckets = bucket_count(df, bucket_col)
    part = list(keys) if keys and n_buckets == 1 else [*keys, bucket_col]
    sort = [F.col(c).desc() if reverse else F.col(c).asc() for c in order]
    frame_end = Window.currentRow if inclusive else -1
    inner = Window.partitionBy(*part).orderBy(*sort) \
        .rowsBetween(Window.unboundedPreceding, frame_end)

    local_cols = [_AGG[s.op](s.expr).over(inner).alias(f"_scan_l{i}") for i, s in enumerate(scans)]
    if n_buckets == 1:
        local = df.select("*", *local_cols)
        joined, carries = local, [None] * len(scans)
    else:
        # The running value at the last row of a bucket is the bucket's
        # total.  Taking it from the window output (the row with the highest
        # row number) keeps both branches on one shuffle of the input, which
        # Spark reuses, instead of aggregating the input a second time.
        upto = Window.partitionBy(*part).orderBy(*sort) \
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        # An exclusive scan also needs the inclusive value for the totals.
        inclusive_cols = [] if inclusive else [
            _AGG[s.op](s.expr).over(upto).alias(f"_scan_i{i}") for i, s in enumerate(scans)]
        local = df.select("*", *local_cols, F.row_number().over(upto).alias("_scan_rn"),
                          *inclusive_cols)
        running = [f"_scan_l{i}" if inclusive else f"_scan_i{i}" for i in range(len(scans))]
        last = F.max_by(F.struct(*[F.col(c).alias(f"t{i}") for i, c in enumerate(running)]),
                        F.col("_scan_rn"))
        totals = local.groupBy(*part).agg(last.alias("_scan_last")).select(
            *part, *[F.col(f"_scan_last.t{i}").alias(f"_scan_t{i}") for i in range(len(scans))])
        bucket_order = F.col(bucket_col).desc() if reverse else F.col(bucket_col).asc()
        before = Window.partitionBy(*keys).orderBy(bucket_order) \
            .rowsBetween(Window.unboundedPreceding, -1)
        carry = totals.select(
            *[F.col(c).alias(f"_scan_k{j}") for j, c in enumerate(part)],
            *[_AGG[s.op](F.col(f"_scan_t{i}")).over(before).alias(f"_scan_c{i}")
              for i, s in enumerate(scans)])
        if not keys and n_buckets is not None and n_buckets <= MAX_BROADCAST_BUCKETS:
            # One row per bucket, so its size is bounded by the bucket count;
            # beyond the bound Spark's own runtime size check decides.
            carry = F.broadcast(carry)
        cond = [F.col(c).eqNullSafe(F.col(f"_scan_k{j}")) if null_safe and c in keys
                else F.col(c) == F.col(f"_scan_k{j}") for j, c in enumerate(part)]
        joined = local.join(carry, on=cond, how="left")
        carries = [F.col(f"_scan_c{i}") for i in range(len(scans))]
    names = {s.name for s in scans}
    kept = [c for c in df.columns
            if c not in names and (keep_bucket or c != bucket_col)]
    return joined.select(*kept, *[_finish(s.op, F.col(f"_scan_l{i}"), carries[i]).alias(s.name)
                                  for i, s in enumerate(scans)])


def _finish(op: str, local: Column, carry: Column | None) -> Column:
    if op == "sum":
        total = F.coalesce(local, F.lit(0))
        return total if carry is None else total + F.coalesce(carry, F.lit(0))
    if carry is None:
        return local
    return F.greatest(local, carry) if op == "max" else F.least(local, carry)


def previous_row(df: DataFrame, keys: list[str], order: list[str], fields: list[str],
                 name: str = "prev", where: Column | None = None, **kw) -> DataFrame:
    """Add struct ``name``: the nearest earlier row of the key (order columns
    first, then ``fields``), or null.  With ``where`` only rows satisfying it
    are candidates ("the previous A row")."""
    row = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in fields])
    if where is not None:
        row = F.when(where, row)
    return ordered_scan(df, keys, order, [Scan(name, "max", row)], inclusive=False, **kw)


def next_row(df: DataFrame, keys: list[str], order: list[str], fields: list[str],
             name: str = "next", where: Column | None = None, **kw) -> DataFrame:
    """Add struct ``name``: the nearest later row of the key, or null."""
    row = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in fields])
    if where is not None:
        row = F.when(where, row)
    return ordered_scan(df, keys, order, [Scan(name, "min", row)], reverse=True,
                        inclusive=False, **kw)
