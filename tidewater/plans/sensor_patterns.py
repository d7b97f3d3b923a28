"""Pattern matches over water-level readings.

Each sensor's readings are matched in (ts, seq) order.  Rows that arrive
behind the 2-second event-time watermark - some earlier-arriving row of any
sensor is at least 3 seconds newer - are ignored first, as a streaming
matcher would drop them.  Stage conditions:

* A, a high reading: ``vc > 100``
* B, a low reading: ``vc < 50``
* N, a near-threshold reading: ``90 <= vc <= 110``
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import patterns as P
from tidewater.operators.watermark import behind_watermark, with_prior_max
from tidewater.sources.tables import read_table

HIGH_LEVEL, LOW_LEVEL, NEAR_RANGE, STOP_LEVEL = 100, 50, (90, 110), 150
WITHIN_S = 10


def high():
    return F.col("vc") > HIGH_LEVEL


def low():
    return F.col("vc") < LOW_LEVEL


def near():
    return F.col("vc").between(*NEAR_RANGE)


def stop():
    return F.col("vc") > STOP_LEVEL


def watermarked_readings(spark: SparkSession, tables_dir: str, delay: int = 2,
                         require_level: bool = True) -> DataFrame:
    """Readings not behind the watermark (and, by default, with a level)."""
    r = read_table(spark, tables_dir, "sensor_readings").select("seq", "sensor_id", "ts", "vc")
    r = with_prior_max(r, "seq", "ts")
    kept = r.where(~behind_watermark(F.col("prior_max"), F.col("ts"), delay)).drop("prior_max")
    if require_level:
        kept = kept.where(F.col("vc").isNotNull())
    return kept


def _rows(spark, tables_dir):
    raw = read_table(spark, tables_dir, "sensor_readings").select("ts")
    return P.prepare(watermarked_readings(spark, tables_dir), bounds_from=raw)


def pattern_single(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every high reading."""
    return watermarked_readings(spark, tables_dir).where(high()) \
        .select("sensor_id", "seq", "ts", "vc")


def pattern_and_or(spark: SparkSession, tables_dir: str, sensor: str = "wl-0000-0001",
                   level: int = 30, cutoff: int = 1772841600) -> DataFrame:
    """Readings with (sensor_id = sensor AND vc > level) OR ts > cutoff."""
    rows = watermarked_readings(spark, tables_dir, require_level=False)
    cond = F.coalesce((F.col("sensor_id") == sensor) & (F.col("vc") > level), F.lit(False)) \
        | (F.col("ts") > cutoff)
    return rows.where(cond).select("sensor_id", "seq", "ts", "vc")


def pattern_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every two successive high readings of a sensor."""
    return P.runs_of_a(_rows(spark, tables_dir), high(), 2, 2) \
        .select("sensor_id", "member_seqs", "first_ts", "last_ts")


def pattern_times_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run of one to three successive high readings of a sensor."""
    return P.runs_of_a(_rows(spark, tables_dir), high(), 1, 3) \
        .select("sensor_id", "member_seqs", F.col("n").cast("int"), "first_ts", "last_ts")


def pattern_times_or_more(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of at least two successive high readings spanning at most 10 s."""
    return P.runs_within(watermarked_readings(spark, tables_dir), high(), 2, WITHIN_S)


def pattern_one_or_more(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of one or more successive high readings spanning at most 10 s."""
    return P.runs_within(watermarked_readings(spark, tables_dir), high(), 1, WITHIN_S)


def pattern_until(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of high readings (within 10 s) that end at any reading above 150,
    which itself belongs to no run."""
    segmented = P.segment_by(_rows(spark, tables_dir), stop())
    return P.runs_within(segmented, high(), 1, WITHIN_S, segment="_segment")


def pattern_next(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One to three successive high readings directly followed by a low one."""
    return P.runs_followed_by(_rows(spark, tables_dir), high(), low(), 1, 3)


def pattern_greedy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Like ``pattern_next`` with a near-threshold follower; a reading that is
    both high and near-threshold belongs to the loop, never the follower."""
    return P.runs_followed_by(_rows(spark, tables_dir), high(), near() & ~high(), 1, 3)


def pattern_optional(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An optional loop of one to three high readings before a low reading:
    the matches of ``pattern_next`` plus every low reading on its own."""
    rows = _rows(spark, tables_dir)
    with_loop = P.runs_followed_by(rows, high(), low(), 1, 3) \
        .select("sensor_id", "loop_seqs", "next_seq", "next_ts")
    alone = rows.where(low()).select("sensor_id", F.array().cast("array<bigint>").alias("loop_seqs"),
                                   F.col("seq").alias("next_seq"), F.col("ts").alias("next_ts"))
    return with_loop.unionByName(alone)


def pattern_consecutive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two high readings with no other reading between them."""
    return P.adjacent_pairs(_rows(spark, tables_dir), high())


def pattern_followed_by(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each high reading with the first later low reading and the next low after it."""
    m = P.followed_by_twice(_rows(spark, tables_dir), high(), low())
    return m.select("sensor_id", "a_seq", "b1_seq", "b2_seq", "a_ts", "b2_ts")


def pattern_followed_by_any(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each high reading with every later low reading within 10 s."""
    return P.pairs_within(watermarked_readings(spark, tables_dir), high(), low(), WITHIN_S)


def pattern_combinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ordered pair of high readings of a sensor within 10 s."""
    pairs = P.pairs_within(watermarked_readings(spark, tables_dir), high(), high(), WITHIN_S)
    return pairs.select("sensor_id", F.array("a_seq", "b_seq").alias("member_seqs"),
                        F.col("a_ts").alias("first_ts"), F.col("b_ts").alias("last_ts"))


def pattern_select(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each high-then-two-low match projected to levels, drop and time span."""
    m = P.followed_by_twice(_rows(spark, tables_dir), high(), low(), extra=["vc"])
    return m.select("sensor_id", "a_seq", "a_vc", "b1_vc", "b2_vc",
                    (F.col("a_vc") - F.col("b2_vc")).alias("drop"),
                    (F.col("b2_ts") - F.col("a_ts")).alias("span_s"))


# Expected-result SQL (DuckDB dialect) for the jobs above.  KEPT_CTE holds the
# readings not behind the watermark, with a level, and each row's position
# ``pos`` in its sensor's (ts, seq) order; ``A`` adds the rank among high rows.

KEPT_CTE = """
WITH r AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
           FROM sensor_readings),
kept AS (SELECT seq, sensor_id, ts, vc,
                row_number() OVER (PARTITION BY sensor_id ORDER BY ts, seq) AS pos
         FROM r WHERE (m IS NULL OR m < ts + 3) AND vc IS NOT NULL),
a AS (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY ts, seq) AS rk
      FROM kept WHERE vc > 100)
"""

PATTERN_SINGLE_SQL = KEPT_CTE + "SELECT sensor_id, seq, ts, vc FROM kept WHERE vc > 100"

PATTERN_AND_OR_SQL = """
WITH r AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
           FROM sensor_readings)
SELECT sensor_id, seq, ts, vc FROM r
WHERE (m IS NULL OR m < ts + 3)
  AND (coalesce(sensor_id = 'wl-0000-0001' AND vc > 30, false) OR ts > 1772841600)
"""

PATTERN_TIMES_SQL = KEPT_CTE + """
SELECT y.sensor_id, [x.seq, y.seq] AS member_seqs, x.ts AS first_ts, y.ts AS last_ts
FROM a x JOIN a y ON x.sensor_id = y.sensor_id AND y.rk = x.rk + 1
"""

PATTERN_TIMES_RANGE_SQL = KEPT_CTE + """
SELECT e.sensor_id,
       (SELECT list(z.seq ORDER BY z.rk) FROM a z
        WHERE z.sensor_id = e.sensor_id AND z.rk BETWEEN s.rk AND e.rk) AS member_seqs,
       CAST(e.rk - s.rk + 1 AS INTEGER) AS n, s.ts AS first_ts, e.ts AS last_ts
FROM a s JOIN a e ON s.sensor_id = e.sensor_id AND e.rk - s.rk BETWEEN 0 AND 2
"""

RUNS_WITHIN_TEMPLATE = """
SELECT e.sensor_id,
       (SELECT list(z.seq ORDER BY z.rk) FROM {src} z
        WHERE z.sensor_id = e.sensor_id {seg_z} AND z.rk BETWEEN s.rk AND e.rk) AS member_seqs,
       CAST(e.rk - s.rk + 1 AS INTEGER) AS n_members, s.ts AS first_ts, e.ts AS last_ts
FROM {src} s JOIN {src} e ON s.sensor_id = e.sensor_id {seg_join}
  AND e.rk - s.rk + 1 >= {min_len} AND e.ts - s.ts <= 10
"""

PATTERN_TIMES_OR_MORE_SQL = KEPT_CTE + RUNS_WITHIN_TEMPLATE.format(
    src="a", seg_z="", seg_join="", min_len=2)

PATTERN_ONE_OR_MORE_SQL = KEPT_CTE + RUNS_WITHIN_TEMPLATE.format(
    src="a", seg_z="", seg_join="", min_len=1)

PATTERN_UNTIL_SQL = KEPT_CTE + """
, g AS (SELECT *, sum(CASE WHEN vc > 150 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY sensor_id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS seg
        FROM kept),
ua AS (SELECT *, row_number() OVER (PARTITION BY sensor_id, seg ORDER BY ts, seq) AS rk
       FROM g WHERE vc > 100 AND vc <= 150)
""" + RUNS_WITHIN_TEMPLATE.format(src="ua", seg_z="AND z.seg = e.seg",
                                  seg_join="AND s.seg = e.seg", min_len=1)

NEXT_TEMPLATE = """
, nx AS (SELECT *, lead(seq) OVER w AS next_seq, lead(ts) OVER w AS next_ts, lead(vc) OVER w AS next_vc
         FROM kept WINDOW w AS (PARTITION BY sensor_id ORDER BY ts, seq)),
ends AS (SELECT a.*, nx.next_seq, nx.next_ts FROM a JOIN nx USING (seq) WHERE {follow})
SELECT e.sensor_id,
       (SELECT list(z.seq ORDER BY z.rk) FROM a z
        WHERE z.sensor_id = e.sensor_id AND z.rk BETWEEN s.rk AND e.rk) AS loop_seqs,
       e.next_seq, s.ts AS first_ts, e.next_ts
FROM a s JOIN ends e ON s.sensor_id = e.sensor_id AND e.rk - s.rk BETWEEN 0 AND 2
"""

PATTERN_NEXT_SQL = KEPT_CTE + NEXT_TEMPLATE.format(follow="nx.next_vc < 50")

PATTERN_GREEDY_SQL = KEPT_CTE + NEXT_TEMPLATE.format(
    follow="nx.next_vc BETWEEN 90 AND 110 AND NOT nx.next_vc > 100")

PATTERN_OPTIONAL_SQL = KEPT_CTE + """
, nx AS (SELECT *, lead(seq) OVER w AS next_seq, lead(ts) OVER w AS next_ts, lead(vc) OVER w AS next_vc
         FROM kept WINDOW w AS (PARTITION BY sensor_id ORDER BY ts, seq)),
ends AS (SELECT a.*, nx.next_seq, nx.next_ts FROM a JOIN nx USING (seq) WHERE nx.next_vc < 50)
SELECT e.sensor_id,
       (SELECT list(z.seq ORDER BY z.rk) FROM a z
        WHERE z.sensor_id = e.sensor_id AND z.rk BETWEEN s.rk AND e.rk) AS loop_seqs,
       e.next_seq, e.next_ts
FROM a s JOIN ends e ON s.sensor_id = e.sensor_id AND e.rk - s.rk BETWEEN 0 AND 2
UNION ALL
SELECT sensor_id, CAST([] AS BIGINT[]), seq, ts FROM kept WHERE vc < 50
"""

PATTERN_CONSECUTIVE_SQL = KEPT_CTE + """
SELECT y.sensor_id, [x.seq, y.seq] AS member_seqs, x.ts AS first_ts, y.ts AS last_ts
FROM kept x JOIN kept y ON x.sensor_id = y.sensor_id AND y.pos = x.pos + 1
WHERE x.vc > 100 AND y.vc > 100
"""

FOLLOWED_CTE = """
, nb AS (SELECT *, first_value(CASE WHEN vc < 50 THEN pos END IGNORE NULLS)
                   OVER (PARTITION BY sensor_id ORDER BY ts, seq
                         ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS nbpos FROM kept),
fb AS (SELECT x.sensor_id, x.seq AS a_seq, x.vc AS a_vc, x.ts AS a_ts,
              b1.seq AS b1_seq, b1.vc AS b1_vc, b2.seq AS b2_seq, b2.vc AS b2_vc, b2.ts AS b2_ts
       FROM nb x JOIN nb b1 ON b1.sensor_id = x.sensor_id AND b1.pos = x.nbpos
       JOIN nb b2 ON b2.sensor_id = x.sensor_id AND b2.pos = b1.nbpos
       WHERE x.vc > 100)
"""

PATTERN_FOLLOWED_BY_SQL = KEPT_CTE + FOLLOWED_CTE + """
SELECT sensor_id, a_seq, b1_seq, b2_seq, a_ts, b2_ts FROM fb
"""

PATTERN_SELECT_SQL = KEPT_CTE + FOLLOWED_CTE + """
SELECT sensor_id, a_seq, a_vc, b1_vc, b2_vc, a_vc - b2_vc AS drop, b2_ts - a_ts AS span_s FROM fb
"""

PATTERN_FOLLOWED_BY_ANY_SQL = KEPT_CTE + """
SELECT x.sensor_id, x.seq AS a_seq, y.seq AS b_seq, x.ts AS a_ts, y.ts AS b_ts
FROM kept x JOIN kept y ON x.sensor_id = y.sensor_id AND y.pos > x.pos AND y.ts - x.ts <= 10
WHERE x.vc > 100 AND y.vc < 50
"""

PATTERN_COMBINATIONS_SQL = KEPT_CTE + """
SELECT x.sensor_id, [x.seq, y.seq] AS member_seqs, x.ts AS first_ts, y.ts AS last_ts
FROM a x JOIN a y ON x.sensor_id = y.sensor_id AND y.rk > x.rk AND y.ts - x.ts <= 10
"""
