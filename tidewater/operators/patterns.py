"""Sequence pattern matching over keyed event sequences.

Patterns are built from stage predicates (boolean Columns) over one key's
rows in a fixed order - here (event time, arrival position).  Every
operator is a composition of ordered scans, windows and equi-joins on
unique ids; none gathers a whole key in one task.

Building blocks:

* ``previous_row`` / ``next_row`` scans give a row's neighbour in the full
  sequence, or its nearest earlier / later row satisfying a stage.
* Numbering the A rows of a key and looking back over blocks of successive
  numbers gives loops of up to n consecutive entries of the A-row list.
* Patterns bounded by a time span (``within``) look back only over that
  span.  Rows are binned by time into bins of the span's width and each
  row is also copied into the following bin, so every candidate of a row
  lies in its own (key, bin) group; the groups are small and a hot key is
  split over its bins.

Key columns and the order columns are parameters; defaults match sensor
readings (``sensor_id``, ``ts``, ``seq``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.scan import Scan, add_order_buckets, next_row, ordered_scan, previous_row, rows_per_bucket

KEY, TIME, ID = "sensor_id", "ts", "seq"


def _ids(arr: Column) -> Column:
    return F.transform(arr, lambda x: x[ID])


def prepare(df: DataFrame, key: str = KEY, time: str = TIME,
            bounds_from: DataFrame | None = None) -> DataFrame:
    """Bucket the rows once by time so that every later scan shares it;
    ``bounds_from`` (e.g. the raw table) supplies the time-range bounds."""
    return add_order_buckets(df, time, bounds_from=bounds_from)


def with_previous_a(df: DataFrame, a: Column, depth: int, key: str = KEY,
                    time: str = TIME) -> DataFrame:
    """Keep the A rows and add ``_upto``: the row itself and up to ``depth``
    entries before it in the key's A-row list, oldest first, as (time, id) structs.

    The A rows of a key are numbered by a scan.  Blocks of successive numbers
    are windowed each on their own, with copies of the last ``depth`` rows of
    the block before, so a hot key is spread over its blocks.
    """
    numbered = ordered_scan(df.withColumn("_is_a", a), [key], [time, ID],
                            [Scan("_n", "sum", F.col("_is_a").cast("int"))]).where(F.col("_is_a")).drop("_is_a")
    size = max(rows_per_bucket(df), depth)
    own, needed = (F.floor((F.col("_n") + i) / F.lit(size)) for i in (0, depth))
    copies = numbered.withColumn("_block", F.explode(F.array_distinct(F.array(own, needed))))
    last = Window.partitionBy(key, "_block").orderBy("_n").rowsBetween(-depth, Window.currentRow)
    return copies.withColumn("_upto", F.collect_list(F.struct(time, ID)).over(last)) \
        .where(F.col("_block") == own).drop("_n", "_block")


def runs_of_a(df: DataFrame, a: Column, min_len: int, max_len: int, key: str = KEY,
              time: str = TIME, ends: Column | None = None, keep: list[Column] = ()) -> DataFrame:
    """Every run of ``min_len`` to ``max_len`` consecutive A-list entries.

    Output: key, ``member_seqs``, ``n``, ``first_ts`` and ``last_ts``.  With
    ``ends``, the last member must satisfy it; ``keep`` adds columns of that member.
    """
    rows = with_previous_a(df, a, max_len - 1, key, time).where(F.size("_upto") >= min_len)
    if ends is not None:
        rows = rows.where(ends)
    runs = rows.withColumn("n", F.explode(F.sequence(F.lit(min_len), F.size("_upto")))) \
        .withColumn("_run", F.slice("_upto", -F.col("n"), F.col("n")))
    return runs.select(key, _ids(F.col("_run")).alias("member_seqs"), "n",
                       F.col("_run")[0][time].alias("first_ts"), F.col(time).alias("last_ts"), *keep)


def runs_followed_by(df: DataFrame, a: Column, nxt: Column, min_len: int, max_len: int,
                     key: str = KEY, time: str = TIME) -> DataFrame:
    """Runs of A-list entries whose last member is directly followed, in the
    key's full sequence, by a row satisfying ``nxt`` (strict contiguity).

    Output: key, ``loop_seqs``, ``next_seq``, ``first_ts``, ``next_ts``.
    """
    with_next = next_row(df.withColumn("_nx", nxt), [key], [time, ID], ["_nx"], name="_next")
    runs = runs_of_a(with_next, a, min_len, max_len, key, time, ends=F.col("_next._nx"),
                     keep=[F.col(f"_next.{ID}").alias("next_seq"), F.col(f"_next.{time}").alias("next_ts")])
    return runs.select(key, F.col("member_seqs").alias("loop_seqs"), "next_seq", "first_ts", "next_ts")


def adjacent_pairs(df: DataFrame, a: Column, key: str = KEY, time: str = TIME) -> DataFrame:
    """Two A rows with no other row between them in the key's sequence."""
    with_prev = previous_row(df.withColumn("_is_a", a), [key], [time, ID], ["_is_a"], name="_p")
    hit = with_prev.where(F.col("_is_a") & F.col("_p._is_a"))
    return hit.select(key, F.array(F.col(f"_p.{ID}"), F.col(ID)).alias("member_seqs"),
                      F.col(f"_p.{time}").alias("first_ts"), F.col(time).alias("last_ts"))


def followed_by_twice(df: DataFrame, a: Column, b: Column, key: str = KEY, time: str = TIME,
                      extra: list[str] = ()) -> DataFrame:
    """Each A row with the first later B row (b1) and the first B row after b1 (b2).

    ``extra`` columns are carried for a, b1 and b2 as ``a_<c>``, ``b1_<c>``,
    ``b2_<c>``.
    """
    fields = [time, *extra]
    scanned = next_row(df.withColumn("_is_b", b), [key], [time, ID], list(extra), name="_nb",
                       where=F.col("_is_b"))
    hop = scanned.where(F.col("_is_b")).select(F.col(ID).alias("_hid"), F.col("_nb").alias("_b2"))
    firsts = scanned.where(a & F.col("_nb").isNotNull())
    joined = firsts.join(hop, F.col(f"_nb.{ID}") == F.col("_hid"), "inner") \
        .where(F.col("_b2").isNotNull())
    cols = [key, F.col(ID).alias("a_seq"), F.col(f"_nb.{ID}").alias("b1_seq"),
            F.col(f"_b2.{ID}").alias("b2_seq")]
    cols += [F.col(c).alias(f"a_{c}") for c in fields]
    cols += [F.col(f"_nb.{c}").alias(f"b1_{c}") for c in fields]
    cols += [F.col(f"_b2.{c}").alias(f"b2_{c}") for c in fields]
    return joined.select(*cols)


def _within_candidates(df: DataFrame, cand: Column, target: Column, within: int,
                       key_cols: list[str], time: str, inclusive: bool) -> DataFrame:
    """For each target row, the candidate rows of its key at most ``within``
    earlier in time and before it in (time, id) order (``inclusive`` keeps
    the row itself), as a sorted array ``_cands`` of (time, id) structs."""
    width = max(int(within), 1)
    base = df.withColumn("_cand", cand).withColumn("_target", target) \
        .where(F.col("_cand") | F.col("_target")) \
        .withColumn("_bin", F.floor(F.col(time) / F.lit(width)))
    copies = base.withColumn("_cbin", F.explode(F.array(F.col("_bin"), F.col("_bin") + 1)))
    w = Window.partitionBy(*key_cols, "_cbin").orderBy(F.col(time)) \
        .rangeBetween(-int(within), 0)
    me = F.struct(F.col(time).alias(time), F.col(ID).alias(ID))
    gathered = copies.withColumn("_all", F.collect_list(F.when(F.col("_cand"), me)).over(w)) \
        .where(F.col("_target") & (F.col("_cbin") == F.col("_bin")))
    if inclusive:
        before = lambda x: (x[time] < F.col(time)) | ((x[time] == F.col(time)) & (x[ID] <= F.col(ID)))
    else:
        before = lambda x: (x[time] < F.col(time)) | ((x[time] == F.col(time)) & (x[ID] < F.col(ID)))
    return gathered.withColumn("_cands", F.array_sort(F.filter("_all", before)))


def runs_within(df: DataFrame, a: Column, min_len: int, within: int, key: str = KEY,
                time: str = TIME, segment: str | None = None) -> DataFrame:
    """Every run of at least ``min_len`` consecutive A-list entries whose
    time span (last minus first) is at most ``within``.  With ``segment``,
    runs stay inside one segment of the key.

    Runs ending at a row are suffixes of that row's candidate list.
    """
    keys = [key] + ([segment] if segment else [])
    c = _within_candidates(df, a, a, within, keys, time, inclusive=True)
    size = F.size("_cands")
    starts = F.sequence(F.lit(1), size - F.lit(min_len) + 1)
    runs = c.where(size >= min_len).select(
        key, time, F.explode(F.transform(starts, lambda i: F.slice("_cands", i, size - i + 1)))
        .alias("_run"))
    return runs.select(key, _ids(F.col("_run")).alias("member_seqs"),
                       F.size("_run").alias("n_members"),
                       F.col("_run")[0][time].alias("first_ts"), F.col(time).alias("last_ts"))


def pairs_within(df: DataFrame, first: Column, second: Column, within: int, key: str = KEY,
                 time: str = TIME) -> DataFrame:
    """Every (earlier row satisfying ``first``, later row satisfying
    ``second``) of one key at most ``within`` apart in time.

    Output: key, ``a_seq``, ``b_seq``, ``a_ts``, ``b_ts``.
    """
    c = _within_candidates(df, first, second, within, [key], time, inclusive=False)
    pairs = c.select(key, F.col(ID).alias("b_seq"), F.col(time).alias("b_ts"),
                     F.explode("_cands").alias("_a"))
    return pairs.select(key, F.col(f"_a.{ID}").alias("a_seq"), "b_seq",
                        F.col(f"_a.{time}").alias("a_ts"), "b_ts")


def segment_by(df: DataFrame, stop: Column, key: str = KEY, time: str = TIME,
               name: str = "_segment") -> DataFrame:
    """Add ``name``: the number of stop rows so far in the key's sequence,
    and drop the stop rows themselves (they belong to no segment)."""
    scanned = ordered_scan(df.withColumn("_stop", stop.cast("int")), [key], [time, ID],
                           [Scan(name, "sum", F.col("_stop"))])
    return scanned.where(F.col("_stop") == 0).drop("_stop")
