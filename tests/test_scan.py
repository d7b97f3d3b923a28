"""The bucketed scan must equal a plain per-key window, whatever the bucketing."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidewater.operators.scan import Scan, next_row, ordered_scan, previous_row


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(7)
    data = []
    for seq in range(600):
        # one hot key holding about half the rows, a few cold ones, and a null key
        key = "hot" if rng.random() < 0.5 else rng.choice(["a", "b", "c", None])
        data.append((seq, key, rng.randint(0, 50), rng.choice([None, 1, 2, 3, 40])))
    return spark.createDataFrame(data, "seq long, k string, ts long, v int")


@pytest.mark.parametrize("n_buckets", [1, 3, 16])
@pytest.mark.parametrize("reverse", [False, True])
@pytest.mark.parametrize("inclusive", [False, True])
def test_scan_matches_window(spark, rows, n_buckets, reverse, inclusive):
    got = ordered_scan(rows, ["k"], ["seq"], [
        Scan("s", "sum", F.col("v")),
        Scan("m", "max", F.col("v")),
        Scan("lo", "min", F.struct("ts", "seq")),
    ], reverse=reverse, inclusive=inclusive, n_buckets=n_buckets, null_safe=True)
    order = F.col("seq").desc() if reverse else F.col("seq").asc()
    w = Window.partitionBy("k").orderBy(order).rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1)
    want = rows.select("*", F.coalesce(F.sum("v").over(w), F.lit(0)).alias("s"),
                       F.max("v").over(w).alias("m"),
                       F.min(F.struct("ts", "seq")).over(w).alias("lo"))
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())


def test_unkeyed_scan(spark, rows):
    got = ordered_scan(rows, [], ["seq"], [Scan("m", "max", F.col("ts"))],
                       inclusive=False, n_buckets=5)
    w = Window.orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    want = rows.select("*", F.max("ts").over(w).alias("m"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_previous_and_next_rows(spark, rows):
    got = previous_row(rows.where("k is not null"), ["k"], ["seq"], ["v"], n_buckets=4)
    got = next_row(got, ["k"], ["seq"], ["v"], where=F.col("v") == 40, n_buckets=4)
    w = Window.partitionBy("k").orderBy("seq")
    want = rows.where("k is not null").select(
        "*", F.lag(F.struct("seq", "v")).over(w).alias("prev"),
        F.min(F.when(F.col("v") == 40, F.struct("seq", "v"))).over(
            w.rowsBetween(1, Window.unboundedFollowing)).alias("next"))
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())


@pytest.mark.parametrize("n", [2, 7, 64, 1000, 50000])
def test_buckets_monotone_and_balanced(spark, n):
    from tidewater.operators.scan import add_order_buckets
    rng = random.Random(n)
    # mostly one dense time range plus outliers at zero and far in the future
    vals = [rng.randint(1_772_400_000, 1_773_100_000) for _ in range(3000)] + [0, 0, 2_000_000_000]
    df = spark.createDataFrame([(v,) for v in vals], "x long")
    got = sorted((r.x, r._scan_bucket) for r in add_order_buckets(df, "x", n).collect())
    buckets = [b for _, b in got]
    assert buckets == sorted(buckets)
    assert 0 <= buckets[0] and buckets[-1] < max(n, 1) * 2
    counts = {}
    for b in buckets:
        counts[b] = counts.get(b, 0) + 1
    assert max(counts.values()) <= max(3 * len(vals) / min(n, len(vals)), 20)
