"""Time windows over sensor readings: arrival-time windows and sessions,
event-time windows with watermarks, allowed lateness and late-data output.

Event-time jobs replay the feed in arrival (``seq``) order: a row is judged
against the largest event time that arrived before it, exactly as a
streaming job with a per-row watermark would judge it (see
``tidewater.operators.watermark``).  Windows are half-open and aligned to
the Unix epoch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.timefn import window_start
from tidewater.operators.sessions import gap_sessions
from tidewater.operators.watermark import (DROPPED, LATE, ON_TIME, lateness, watermark_ms,
                                           with_prior_max)
from tidewater.sinks.files import delivered, write_labelled
from tidewater.sources.tables import read_table

ARRIVAL_WINDOW = "20 seconds"


def _readings(spark, tables_dir):
    return read_table(spark, tables_dir, "sensor_readings")


def _arrival_windowed(spark, tables_dir, levelled: bool) -> DataFrame:
    r = _readings(spark, tables_dir)
    if levelled:
        r = r.where(F.col("vc").isNotNull())
    return r.withColumn("_w", F.window("arrival_ts", ARRIVAL_WINDOW))


# --- arrival-time windows ------------------------------------------------------------

def window_aggregate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Level sum per sensor and 20-second arrival window, as a long."""
    w = _arrival_windowed(spark, tables_dir, True)
    return w.groupBy("sensor_id", "_w").agg(F.sum("vc").cast("bigint").alias("vc_sum")) \
        .select("sensor_id", F.col("_w.start").alias("window_start"),
                F.col("_w.end").alias("window_end"), "vc_sum")


def window_reduce(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor and 20-second arrival window: the first level (by seq)
    minus every later one, and the first reading's ts.

    first - (sum - first) = 2 * first - sum, so this is an ordinary
    partial aggregate (first by seq and sum) instead of a sequential fold.
    """
    w = _arrival_windowed(spark, tables_dir, True)
    agg = w.groupBy("sensor_id", "_w").agg(
        F.min(F.struct("seq", "vc", "ts")).alias("_first"),
        F.sum(F.col("vc").cast("bigint")).alias("_sum"))
    return agg.select("sensor_id", F.col("_w.start").alias("window_start"),
                      F.col("_w.end").alias("window_end"), F.col("_first.ts").alias("first_ts"),
                      (F.lit(2) * F.col("_first.vc").cast("bigint") - F.col("_sum")).alias("result"))


def window_elements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading with its 20-second arrival window; a projection, so no
    window's rows are ever gathered in one place."""
    w = _arrival_windowed(spark, tables_dir, False)
    return w.select("sensor_id", F.col("_w.start").alias("window_start"),
                    F.col("_w.end").alias("window_end"), "seq", "vc")


def window_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All readings of each 20-second arrival window, across sensors, as one
    list sorted by seq.  The list is built from per-task partial lists;
    ``window_elements`` is the row form for windows too large for one row."""
    w = _arrival_windowed(spark, tables_dir, False)
    agg = w.groupBy("_w").agg(
        F.count(F.lit(1)).alias("n"),
        F.sort_array(F.collect_list(F.struct("seq", "sensor_id", "ts", "vc"))).alias("readings"))
    return agg.select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
                      "n", "readings")


def dynamic_gap_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival-time sessions per sensor where each reading keeps the session
    open for vc seconds; touching or overlapping readings share a session."""
    r = _readings(spark, tables_dir).where(F.col("vc").isNotNull() & (F.col("vc") > 0))
    r = r.withColumn("_t", F.unix_micros("arrival_ts"))
    s = gap_sessions(r, ["sensor_id"], "_t", F.col("_t") + F.col("vc").cast("bigint") * 1_000_000,
                     {"count": F.lit(1)})
    return s.select("sensor_id", F.timestamp_micros("session_start").alias("session_start"),
                    F.timestamp_micros("session_end").alias("session_end"), "count")


# --- event-time windows --------------------------------------------------------------

def _classified(spark, tables_dir, size: int, delay: int, allowed: int) -> DataFrame:
    r = with_prior_max(_readings(spark, tables_dir).select("seq", "sensor_id", "ts", "vc"))
    r = r.withColumn("_start", window_start(F.col("ts"), size))
    return r.withColumn("_class", lateness(F.col("prior_max"), F.col("_start") + size, delay, allowed))


def _window_cols(size: int):
    return [F.timestamp_seconds("_start").alias("window_start"),
            F.timestamp_seconds(F.col("_start") + size).alias("window_end")]


def _kept_counts(rows: DataFrame, size: int) -> DataFrame:
    return rows.groupBy("sensor_id", "_start").agg(F.count(F.lit(1)).alias("count")) \
        .select("sensor_id", *_window_cols(size), "count")


def event_tumbling_ordered(spark: SparkSession, tables_dir: str, size: int = 5) -> DataFrame:
    """Counts per sensor and 5-second event window, with no disorder allowed."""
    c = _classified(spark, tables_dir, size, 0, 0)
    return _kept_counts(c.where(F.col("_class") == ON_TIME), size)


def event_tumbling(spark: SparkSession, tables_dir: str, size: int = 5, delay: int = 2) -> DataFrame:
    """Counts per sensor and 5-second event window with a 2-second delay."""
    c = _classified(spark, tables_dir, size, delay, 0)
    return _kept_counts(c.where(F.col("_class") == ON_TIME), size)


def event_sliding(spark: SparkSession, tables_dir: str, size: int = 6, slide: int = 3,
                  delay: int = 2) -> DataFrame:
    """Counts per sensor in 6-second event windows every 3 seconds; a row is
    judged separately in each window that holds it."""
    r = with_prior_max(_readings(spark, tables_dir).select("seq", "sensor_id", "ts"))
    last = window_start(F.col("ts"), slide)
    starts = F.sequence(last - F.lit(((size - 1) // slide) * slide), last, F.lit(slide))
    r = r.withColumn("_start", F.explode(starts)) \
        .where(F.col("_start") + size > F.col("ts"))
    kept = r.where(lateness(F.col("prior_max"), F.col("_start") + size, delay) == ON_TIME)
    return _kept_counts(kept, size)


def event_session(spark: SparkSession, tables_dir: str, gap: int = 5, delay: int = 2) -> DataFrame:
    """Event-time sessions per sensor with a 5-second gap; rows behind the
    2-second watermark of their own session window are dropped first."""
    raw = _readings(spark, tables_dir).select("seq", "sensor_id", "ts")
    r = with_prior_max(raw)
    kept = r.where(F.col("prior_max").isNull() | (F.col("prior_max") < F.col("ts") + gap + delay))
    s = gap_sessions(kept, ["sensor_id"], "ts", F.col("ts") + F.lit(gap), {"count": F.lit(1)},
                     bounds_from=raw)
    return s.select("sensor_id", F.timestamp_seconds("session_start").alias("session_start"),
                    F.timestamp_seconds("session_end").alias("session_end"), "count")


def watermark_audit(spark: SparkSession, tables_dir: str, delay: int = 2) -> DataFrame:
    """Each reading with the newest event time so far, the watermark a
    ``delay``-second bound gives, and how far the reading lags behind."""
    r = with_prior_max(_readings(spark, tables_dir).select("seq", "sensor_id", "ts"),
                       name="max_ts", inclusive=True)
    return r.select("seq", "sensor_id", "ts", "max_ts",
                    watermark_ms(F.col("max_ts"), delay).alias("watermark_ms"),
                    (F.col("max_ts") - F.col("ts")).alias("lag_s"))


def allowed_lateness(spark: SparkSession, tables_dir: str, size: int = 5, delay: int = 2,
                     allowed: int = 2) -> DataFrame:
    """Window counts as emitted with allowed lateness: the on-time count when
    the window fires (emission 0), then one corrected count per late row."""
    c = _classified(spark, tables_dir, size, delay, allowed).where(F.col("_class") != DROPPED)
    per_window = c.groupBy("sensor_id", "_start").agg(
        F.sum((F.col("_class") == ON_TIME).cast("int")).alias("_on"))
    first = per_window.where(F.col("_on") > 0).select(
        "sensor_id", *_window_cols(size), F.lit(0).alias("emission_no"),
        F.col("_on").cast("bigint").alias("count"))
    late = c.where(F.col("_class") == LATE).withColumn(
        "emission_no", F.row_number().over(Window.partitionBy("sensor_id", "_start").orderBy("seq")))
    late = late.join(per_window, ["sensor_id", "_start"]).select(
        "sensor_id", *_window_cols(size), F.col("emission_no").cast("int"),
        (F.col("_on") + F.col("emission_no")).cast("bigint").alias("count"))
    return first.unionByName(late)


def late_rows(spark: SparkSession, tables_dir: str, size: int = 5, delay: int = 2,
              allowed: int = 2, output_dir: str | None = None) -> DataFrame:
    """Readings that arrive after their window closed and its lateness passed."""
    c = _classified(spark, tables_dir, size, delay, allowed)
    dropped = c.where(F.col("_class") == DROPPED).select(
        "seq", "sensor_id", "ts", "vc", F.timestamp_seconds("_start").alias("window_start"))
    return delivered(dropped, output_dir, "late_readings", label="late")


def sensor_window_counts_with_late(spark: SparkSession, tables_dir: str, size: int = 5,
                                   delay: int = 2, allowed: int = 2,
                                   late_dir: str | None = None) -> DataFrame:
    """On-time and final (on-time plus late) counts per sensor and window;
    dropped rows go to the late side output when ``late_dir`` is given."""
    c = _classified(spark, tables_dir, size, delay, allowed)
    if late_dir:
        dropped = c.where(F.col("_class") == DROPPED).select(
            "seq", "sensor_id", "ts", "vc", F.timestamp_seconds("_start").alias("window_start"),
            F.lit("late").alias("label"))
        write_labelled(dropped, late_dir)
    counted = c.where(F.col("_class") != DROPPED)
    return counted.groupBy("sensor_id", "_start").agg(
        F.sum((F.col("_class") == ON_TIME).cast("int")).cast("bigint").alias("on_time_count"),
        F.count(F.lit(1)).alias("final_count")) \
        .select("sensor_id", *_window_cols(size), "on_time_count", "final_count")


def sensor_minute_levels(spark: SparkSession, tables_dir: str, carry: int = 10) -> DataFrame:
    """A regular series with one level per sensor and minute.

    Up to ``carry`` empty minutes after one with readings repeat its last level;
    longer gaps stay open behind them. Readings are grouped by minute first, so
    only minutes are put in order.
    """
    minutes = read_table(spark, tables_dir, "sensor_readings").where(F.col("vc").isNotNull()) \
        .groupBy("sensor_id", window_start(F.col("ts"), 60).alias("_start")).agg(
            F.count(F.lit(1)).alias("_n"), F.avg("vc").alias("_avg"), F.max_by("vc", F.struct("ts", "seq")).alias("last_level"))
    following = F.lead("_start").over(Window.partitionBy("sensor_id").orderBy("_start"))
    gap = F.coalesce(((following - F.col("_start")) / 60).cast("int") - 1, F.lit(0))
    series = minutes.withColumn("_gap", F.least(F.lit(carry), gap)).withColumn("_step", F.explode(F.sequence(F.lit(0), F.col("_gap"))))
    read = F.col("_step") == 0
    return series.select(
        "sensor_id", F.timestamp_seconds(F.col("_start") + F.col("_step") * 60).alias("minute_start"),
        F.when(read, F.col("_n")).otherwise(0).alias("readings"), F.when(read, F.col("_avg")).alias("avg_level"), "last_level")


# Expected-result SQL (DuckDB dialect) for the jobs above.  PRIOR_CTE adds m, the
# largest ts among earlier arrivals of any sensor.

PRIOR_CTE = """
WITH r AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
           FROM sensor_readings)
"""

ARRIVAL_CTE = """
WITH a AS (SELECT *, epoch_us(arrival_ts) - ((epoch_us(arrival_ts) % 20000000) + 20000000) % 20000000
                  AS ws FROM sensor_readings)
"""

WINDOW_AGGREGATE_SQL = ARRIVAL_CTE + """
SELECT sensor_id, make_timestamp(ws) AS window_start, make_timestamp(ws + 20000000) AS window_end,
       CAST(sum(vc) AS BIGINT) AS vc_sum
FROM a WHERE vc IS NOT NULL GROUP BY 1, 2, 3
"""

WINDOW_REDUCE_SQL = ARRIVAL_CTE + """
SELECT sensor_id, make_timestamp(ws) AS window_start, make_timestamp(ws + 20000000) AS window_end,
       arg_min(ts, seq) AS first_ts, CAST(2 * arg_min(vc, seq) - sum(vc) AS BIGINT) AS result
FROM a WHERE vc IS NOT NULL GROUP BY 1, 2, 3
"""

WINDOW_ELEMENTS_SQL = ARRIVAL_CTE + """
SELECT sensor_id, make_timestamp(ws) AS window_start, make_timestamp(ws + 20000000) AS window_end,
       seq, vc FROM a
"""

WINDOW_ALL_SQL = ARRIVAL_CTE + """
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 20000000) AS window_end,
       count(*) AS n,
       list({'seq': seq, 'sensor_id': sensor_id, 'ts': ts, 'vc': vc} ORDER BY seq) AS readings
FROM a GROUP BY 1, 2
"""

DYNAMIC_GAP_SESSION_SQL = """
WITH t AS (SELECT sensor_id, epoch_us(arrival_ts) AS s, epoch_us(arrival_ts) + vc * 1000000 AS e
           FROM sensor_readings WHERE vc IS NOT NULL AND vc > 0),
o AS (SELECT *, max(e) OVER (PARTITION BY sensor_id ORDER BY s
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pe FROM t),
f AS (SELECT *, max(CASE WHEN pe IS NULL OR s > pe THEN s END)
                OVER (PARTITION BY sensor_id ORDER BY s
                      RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM o)
SELECT sensor_id, make_timestamp(min(s)) AS session_start, make_timestamp(max(e)) AS session_end,
       count(*) AS count FROM f GROUP BY sensor_id, sid
"""

EVENT_TUMBLING_ORDERED_SQL = PRIOR_CTE + """
, k AS (SELECT *, ts - ((ts % 5) + 5) % 5 AS st FROM r)
SELECT sensor_id, make_timestamp(st * 1000000) AS window_start,
       make_timestamp((st + 5) * 1000000) AS window_end, count(*) AS count
FROM k WHERE m IS NULL OR m < st + 5 GROUP BY 1, 2, 3
"""

EVENT_TUMBLING_SQL = PRIOR_CTE + """
, k AS (SELECT *, ts - ((ts % 5) + 5) % 5 AS st FROM r)
SELECT sensor_id, make_timestamp(st * 1000000) AS window_start,
       make_timestamp((st + 5) * 1000000) AS window_end, count(*) AS count
FROM k WHERE m IS NULL OR m < st + 5 + 2 GROUP BY 1, 2, 3
"""

EVENT_SLIDING_SQL = PRIOR_CTE + """
, k AS (SELECT *, ts - ((ts % 3) + 3) % 3 - j * 3 AS st FROM r, range(0, 2) x(j))
SELECT sensor_id, make_timestamp(st * 1000000) AS window_start,
       make_timestamp((st + 6) * 1000000) AS window_end, count(*) AS count
FROM k WHERE st + 6 > ts AND (m IS NULL OR m < st + 6 + 2) GROUP BY 1, 2, 3
"""

EVENT_SESSION_SQL = PRIOR_CTE + """
, k AS (SELECT sensor_id, ts FROM r WHERE m IS NULL OR m < ts + 7),
o AS (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY sensor_id ORDER BY ts) <= 5
                     THEN 0 ELSE 1 END AS new FROM k),
s AS (SELECT *, sum(new) OVER (PARTITION BY sensor_id ORDER BY ts, new DESC ROWS UNBOUNDED PRECEDING)
             AS sid FROM o)
SELECT sensor_id, make_timestamp(min(ts) * 1000000) AS session_start,
       make_timestamp((max(ts) + 5) * 1000000) AS session_end, count(*) AS count
FROM s GROUP BY sensor_id, sid
"""

WATERMARK_AUDIT_SQL = """
WITH r AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) AS max_ts FROM sensor_readings)
SELECT seq, sensor_id, ts, max_ts, max_ts * 1000 - 2000 - 1 AS watermark_ms, max_ts - ts AS lag_s FROM r
"""

LATENESS_CTE = PRIOR_CTE + """
, c AS (SELECT *, ts - ((ts % 5) + 5) % 5 AS st,
               CASE WHEN m >= ts - ((ts % 5) + 5) % 5 + 5 + 4 THEN 'dropped'
                    WHEN m >= ts - ((ts % 5) + 5) % 5 + 5 + 2 THEN 'late'
                    ELSE 'on_time' END AS cls FROM r)
"""

ALLOWED_LATENESS_SQL = LATENESS_CTE + """
, w AS (SELECT sensor_id, st, count(*) FILTER (WHERE cls = 'on_time') AS ontime
        FROM c WHERE cls <> 'dropped' GROUP BY 1, 2),
l AS (SELECT sensor_id, st, row_number() OVER (PARTITION BY sensor_id, st ORDER BY seq) AS k
      FROM c WHERE cls = 'late')
SELECT sensor_id, make_timestamp(st * 1000000) AS window_start,
       make_timestamp((st + 5) * 1000000) AS window_end, 0 AS emission_no, ontime AS count
FROM w WHERE ontime > 0
UNION ALL
SELECT l.sensor_id, make_timestamp(l.st * 1000000), make_timestamp((l.st + 5) * 1000000),
       CAST(l.k AS INTEGER), w.ontime + l.k
FROM l JOIN w USING (sensor_id, st)
"""

LATE_ROWS_SQL = LATENESS_CTE + """
SELECT seq, sensor_id, ts, vc, make_timestamp(st * 1000000) AS window_start FROM c WHERE cls = 'dropped'
"""

SENSOR_WINDOW_COUNTS_WITH_LATE_SQL = LATENESS_CTE + """
SELECT sensor_id, make_timestamp(st * 1000000) AS window_start,
       make_timestamp((st + 5) * 1000000) AS window_end,
       count(*) FILTER (WHERE cls = 'on_time') AS on_time_count, count(*) AS final_count
FROM c WHERE cls <> 'dropped' GROUP BY 1, 2, 3
"""

SENSOR_MINUTE_LEVELS_SQL = """
WITH m AS (SELECT sensor_id, ts - ((ts % 60) + 60) % 60 AS start, count(*) AS n, avg(vc) AS level, last(vc ORDER BY ts, seq) AS last_level
           FROM sensor_readings WHERE vc IS NOT NULL GROUP BY 1, 2),
g AS (SELECT *, lead(start) OVER (PARTITION BY sensor_id ORDER BY start) AS following FROM m)
SELECT sensor_id, make_timestamp(start * 1000000) AS minute_start, n AS readings, level AS avg_level, last_level FROM g
UNION ALL
SELECT sensor_id, make_timestamp((start + k * 60) * 1000000), 0, NULL, last_level
FROM g, range(1, 11) r(k) WHERE start + k * 60 < following
"""
