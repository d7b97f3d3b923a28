"""Jobs over water-level sensor readings: projections, routing, running
values, count windows, top-k levels, alerts and timer-style notices.

Readings arrive in ``seq`` order (a unique arrival position).  Running
values follow a sensor's readings in that order and skip null levels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.records import parse_reading_json, reading_json
from tidewater.operators.alerts import jump_alerts, sustained_rise_alerts
from tidewater.operators.counts import sliding_count_windows, tumbling_count_windows
from tidewater.operators.layout import by_key, even_spread
from tidewater.operators.mapper import suffix_lines
from tidewater.operators.scan import Scan, ordered_scan
from tidewater.operators.topk import running_top_k as running_top_k_op
from tidewater.operators.topk import top_k_values
from tidewater.session import work_dir
from tidewater.sinks.files import delivered, write_labelled
from tidewater.sources.feed import split_feed
from tidewater.sources.tables import read_table

HOT_SENSOR = "wl-0000-0001"


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sensor_readings")


def levelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with a water level (null levels are skipped by running values)."""
    return readings(spark, tables_dir).where(F.col("vc").isNotNull())


# --- projections, filters and layout -------------------------------------------------

def reading_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading with its event time as a timestamp and the level plus one."""
    return readings(spark, tables_dir).select(
        "seq", "sensor_id", F.timestamp_seconds("ts").alias("event_time"),
        (F.col("vc") + 1).alias("vc_plus_one"))


def reading_filter(spark: SparkSession, tables_dir: str, sensor: str = HOT_SENSOR) -> DataFrame:
    """The readings of one sensor, compared exactly."""
    return readings(spark, tables_dir).where(F.col("sensor_id") == sensor)


def partition_by_sensor(spark: SparkSession, tables_dir: str, n: int | None = None) -> DataFrame:
    """All readings, laid out so each sensor's rows share one partition."""
    return by_key(readings(spark, tables_dir), ["sensor_id"], n)


def rebalance_readings(spark: SparkSession, tables_dir: str, n: int | None = None) -> DataFrame:
    """All readings, spread evenly over ``n`` partitions whatever the key skew."""
    return even_spread(readings(spark, tables_dir), n)


def reading_json_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading encoded as JSON and decoded back into typed columns."""
    enc = readings(spark, tables_dir).select("seq", reading_json().alias("json"))
    return enc.select("seq", "json", parse_reading_json("json").alias("_d")) \
        .select("seq", "json", "_d.id", "_d.ts", "_d.vc")


def union_sensor_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings and readings parsed from the raw feed, duplicates kept,
    each level raised by 100."""
    typed = readings(spark, tables_dir).select(F.lit("readings").alias("source"),
                                               "sensor_id", "ts", "vc")
    parsed, _ = split_feed(read_table(spark, tables_dir, "sensor_feed"))
    feed = parsed.select(F.lit("feed").alias("source"), "sensor_id", "ts", "vc")
    return typed.unionByName(feed).select("source", "sensor_id", "ts",
                                          (F.col("vc") + 100).alias("vc_plus_100"))


def connect_mixed_streams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Water levels and text lines merged into one stream of strings, each
    side mapped by its own rule."""
    levels = readings(spark, tables_dir).select(
        F.lit("readings").alias("side"), F.col("seq").alias("origin_id"),
        F.col("vc").cast("string").alias("text"))
    lines = read_table(spark, tables_dir, "word_lines").select(
        F.lit("lines").alias("side"), F.col("line_id").alias("origin_id"),
        F.col("line").alias("text"))
    return levels.unionByName(lines)


def line_suffix_map(spark: SparkSession, tables_dir: str, suffix: str = "1") -> DataFrame:
    """Each text line with a marker appended, by a mapper with per-task setup
    and teardown."""
    lines = read_table(spark, tables_dir, "word_lines").select("line_id", "line")
    return suffix_lines(lines, suffix)


def sensor_threshold_split(spark: SparkSession, tables_dir: str, threshold: int = 5,
                           output_dir: str | None = None) -> DataFrame:
    """Every reading labelled 'main', plus a 'warning' copy of readings with
    vc above ``threshold``; one pass, routed by an exploded label array."""
    r = readings(spark, tables_dir)
    labels = F.when(F.col("vc") > threshold, F.array(F.lit("main"), F.lit("warning"))) \
        .otherwise(F.array(F.lit("main")))
    out = r.select(F.explode(labels).alias("label"), "seq", "sensor_id", "ts", "vc")
    target = output_dir or work_dir(spark, "threshold_split")
    write_labelled(out, target)
    return spark.read.schema(out.schema).parquet(target).select(out.columns)


# --- running values ------------------------------------------------------------------

def running_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading with its sensor's sum of levels so far."""
    out = ordered_scan(levelled(spark, tables_dir), ["sensor_id"], ["seq"],
                       [Scan("vc_sum", "sum", F.col("vc").cast("bigint"))])
    return out.select("seq", "sensor_id", F.col("vc_sum").cast("bigint"))


def running_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading with its sensor's mean level so far."""
    out = ordered_scan(levelled(spark, tables_dir), ["sensor_id"], ["seq"],
                       [Scan("_s", "sum", F.col("vc").cast("bigint")), Scan("_n", "sum", F.lit(1))])
    return out.select("seq", "sensor_id", (F.col("_s") / F.col("_n")).cast("double").alias("vc_avg"))


def running_reduce(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading with its sensor's running level sum and first reading's ts."""
    out = ordered_scan(levelled(spark, tables_dir), ["sensor_id"], ["seq"], [
        Scan("_first", "min", F.struct("seq", "ts")),
        Scan("vc_sum", "sum", F.col("vc").cast("bigint"))])
    return out.select("seq", "sensor_id", F.col("_first.ts").alias("first_ts"),
                      F.col("vc_sum").cast("bigint"))


def running_max_by(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading with the best reading so far: highest vc, later seq on ties."""
    out = ordered_scan(levelled(spark, tables_dir), ["sensor_id"], ["seq"],
                       [Scan("_best", "max", F.struct("vc", "seq", "ts"))])
    return out.select("seq", "sensor_id", F.col("_best.seq").alias("best_seq"),
                      F.col("_best.ts").alias("best_ts"), F.col("_best.vc").alias("best_vc"))


def running_total(spark: SparkSession, tables_dir: str, sensor: str = HOT_SENSOR) -> DataFrame:
    """Unkeyed running level sum over one sensor's readings, with each
    reading's own ts.  The sensor may hold a large share of all rows, so the
    global running sum is a bucketed scan rather than a one-task window."""
    r = levelled(spark, tables_dir).where(F.col("sensor_id") == sensor).select("seq", "ts", "vc")
    out = ordered_scan(r, [], ["seq"], [Scan("total", "sum", F.col("vc").cast("bigint"))])
    return out.select("seq", "ts", F.col("total").cast("bigint"))


def running_top_k(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """After each reading, the k highest levels so far for its sensor."""
    r = levelled(spark, tables_dir).select("seq", "sensor_id", "vc")
    return running_top_k_op(r, "sensor_id", "seq", "vc", k).select("seq", "sensor_id", "top_vc")


def top_k_levels(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The k highest levels of each sensor over all its readings."""
    return top_k_values(levelled(spark, tables_dir), "sensor_id", "vc", k)


def count_window_tumbling(spark: SparkSession, tables_dir: str, size: int = 5) -> DataFrame:
    """Level sum per block of ``size`` consecutive readings of a sensor."""
    return tumbling_count_windows(levelled(spark, tables_dir), "sensor_id", "seq", "vc", size)


def count_window_sliding(spark: SparkSession, tables_dir: str, size: int = 5,
                         slide: int = 2) -> DataFrame:
    """On every second reading of a sensor, the level sum of its last 5 readings."""
    return sliding_count_windows(levelled(spark, tables_dir), "sensor_id", "seq", "vc",
                                 size, slide).select("sensor_id", "seq", "row_no", "vc_sum")


# --- alerts and timers ---------------------------------------------------------------

def sensor_jump_alert(spark: SparkSession, tables_dir: str, threshold: int = 10,
                      main_dir: str | None = None) -> DataFrame:
    """Readings whose level differs from the sensor's previous level by more
    than ``threshold``.  All readings go on to the main output, ``main_dir``
    or a new working folder."""
    r = levelled(spark, tables_dir)
    delivered(readings(spark, tables_dir), main_dir, "jump_alert_readings", label="main")
    return jump_alerts(r, threshold).select("seq", "sensor_id", "ts", "vc", "prev_vc")


def sustained_rise_alert(spark: SparkSession, tables_dir: str, hold_s: int = 10,
                         output_dir: str | None = None) -> DataFrame:
    """Alerts for levels that keep rising for ``hold_s`` seconds of arrival time.

    Below ``output_dir`` (or a new working folder), ``label=main`` gets all
    readings and ``label=alert`` the alerts."""
    target = output_dir or work_dir(spark, "rise_alerts")
    delivered(readings(spark, tables_dir), target, "rise_alerts", label="main")
    return delivered(sustained_rise_alerts(levelled(spark, tables_dir), hold_s), target, "rise_alerts", label="alert")


def delayed_notice(spark: SparkSession, tables_dir: str, delay_ms: int = 5000) -> DataFrame:
    """A notice per sensor ``delay_ms`` after each arrival (millisecond
    precision); requests due at the same millisecond merge."""
    due = readings(spark, tables_dir).select(
        "sensor_id", F.timestamp_millis(F.unix_millis("arrival_ts") + F.lit(delay_ms)).alias("fire_at"))
    return due.groupBy("sensor_id", "fire_at").agg(F.count(F.lit(1)).alias("requests"))


def event_deadline(spark: SparkSession, tables_dir: str, delay_s: int = 5) -> DataFrame:
    """Each distinct (sensor, ts + delay) event-time deadline, once passed."""
    return readings(spark, tables_dir).select(
        "sensor_id", F.timestamp_seconds(F.col("ts") + F.lit(delay_s)).alias("fire_at")).distinct()


def key_heartbeat(spark: SparkSession, tables_dir: str, step_ms: int = 200,
                  chunk_ticks: int = 100_000) -> DataFrame:
    """Ticks every ``step_ms`` per sensor from its first arrival until its last.

    The tick range of a sensor is first cut into chunks which are spread
    over tasks, so one long-lived sensor does not generate all of its ticks
    in a single task.  The number of tasks is fixed: judged by the few bytes
    of the chunks, Spark would join them into one or two tasks.
    """
    step_us = step_ms * 1000
    span = readings(spark, tables_dir).groupBy("sensor_id").agg(
        F.unix_micros(F.min("arrival_ts")).alias("_first"),
        F.unix_micros(F.max("arrival_ts")).alias("_last"))
    span = span.withColumn("_n", F.floor((F.col("_last") - F.col("_first")) / F.lit(step_us)))
    chunks = span.where(F.col("_n") >= 1).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col("_n") - 1) / F.lit(chunk_ticks)))))
    chunks = by_key(chunks, ["sensor_id", "_chunk"])
    lo = F.col("_chunk") * chunk_ticks + 1
    hi = F.least(F.col("_n"), (F.col("_chunk") + 1) * chunk_ticks)
    ticks = chunks.select("sensor_id", "_first", F.explode(F.sequence(lo, hi)).alias("tick_no"))
    return ticks.select("sensor_id", F.col("tick_no").cast("bigint"),
                        F.timestamp_micros(F.col("_first") + F.col("tick_no") * step_us).alias("tick_at"))


# Expected-result SQL (DuckDB dialect) for the exact jobs above.

READING_JSON_EXPR = """CASE WHEN vc IS NULL THEN CAST(json_object('id', sensor_id, 'ts', ts) AS VARCHAR)
  ELSE CAST(json_object('id', sensor_id, 'ts', ts, 'vc', vc) AS VARCHAR) END"""

FEED_PARSE_CTE = """
WITH f AS (
  SELECT *, CASE WHEN strpos(line, ',') > 0 THEN string_split(line, ',')
                 ELSE string_split(line, ' ') END AS p FROM sensor_feed),
feed AS (
  SELECT feed_partition, feed_offset, arrival_ts, p[1] AS sensor_id,
         TRY_CAST(p[2] AS BIGINT) AS ts, TRY_CAST(p[3] AS INTEGER) AS vc
  FROM f
  WHERE len(p) = 3 AND length(p[1]) > 0 AND regexp_full_match(p[2], '-?[0-9]+')
    AND regexp_full_match(p[3], '-?[0-9]+')
    AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL AND TRY_CAST(p[3] AS INTEGER) IS NOT NULL)
"""

READING_PROJECTION_SQL = """
SELECT seq, sensor_id, make_timestamp(ts * 1000000) AS event_time, vc + 1 AS vc_plus_one
FROM sensor_readings
"""

READING_FILTER_SQL = """
SELECT seq, sensor_id, ts, vc, arrival_ts FROM sensor_readings WHERE sensor_id = 'wl-0000-0001'
"""

PARTITION_BY_SENSOR_SQL = "SELECT seq, sensor_id, ts, vc, arrival_ts FROM sensor_readings"

REBALANCE_READINGS_SQL = PARTITION_BY_SENSOR_SQL

READING_JSON_ROUNDTRIP_SQL = f"""
SELECT seq, {READING_JSON_EXPR} AS json, sensor_id AS id, ts, vc FROM sensor_readings
"""

SENSOR_JSON_PUBLISH_SQL = f"""
SELECT seq, CAST(NULL AS VARCHAR) AS msg_key, {READING_JSON_EXPR} AS value FROM sensor_readings
"""

SENSOR_SEARCH_EXPORT_SQL = f"""
SELECT seq AS doc_id, {READING_JSON_EXPR} AS document FROM sensor_readings
"""

SENSOR_LATEST_UPSERT_SQL = f"""
WITH l AS (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY seq DESC) AS rn
           FROM sensor_readings)
SELECT '0325' AS hash_name, sensor_id AS field, seq, {READING_JSON_EXPR} AS value FROM l WHERE rn = 1
"""

UNION_SENSOR_SOURCES_SQL = FEED_PARSE_CTE + """
SELECT 'readings' AS source, sensor_id, ts, vc + 100 AS vc_plus_100 FROM sensor_readings
UNION ALL SELECT 'feed', sensor_id, ts, vc + 100 FROM feed
"""

CONNECT_MIXED_STREAMS_SQL = """
SELECT 'readings' AS side, seq AS origin_id, CAST(vc AS VARCHAR) AS text FROM sensor_readings
UNION ALL SELECT 'lines', line_id, line FROM word_lines
"""

LINE_SUFFIX_MAP_SQL = "SELECT line_id, line || '1' AS text FROM word_lines"

SENSOR_THRESHOLD_SPLIT_SQL = """
SELECT 'main' AS label, seq, sensor_id, ts, vc FROM sensor_readings
UNION ALL SELECT 'warning', seq, sensor_id, ts, vc FROM sensor_readings WHERE vc > 5
"""

RUNNING_SUM_SQL = """
SELECT seq, sensor_id, CAST(sum(vc) OVER (PARTITION BY sensor_id ORDER BY seq
       ROWS UNBOUNDED PRECEDING) AS BIGINT) AS vc_sum
FROM sensor_readings WHERE vc IS NOT NULL
"""

RUNNING_AVG_SQL = """
SELECT seq, sensor_id, avg(vc) OVER (PARTITION BY sensor_id ORDER BY seq ROWS UNBOUNDED PRECEDING)
       AS vc_avg
FROM sensor_readings WHERE vc IS NOT NULL
"""

RUNNING_REDUCE_SQL = """
SELECT seq, sensor_id,
       first_value(ts) OVER (PARTITION BY sensor_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS first_ts,
       CAST(sum(vc) OVER (PARTITION BY sensor_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS BIGINT)
       AS vc_sum
FROM sensor_readings WHERE vc IS NOT NULL
"""

RUNNING_MAX_BY_SQL = """
WITH b AS (
  SELECT seq, sensor_id, max({'vc': vc, 'seq': seq, 'ts': ts})
         OVER (PARTITION BY sensor_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS best
  FROM sensor_readings WHERE vc IS NOT NULL)
SELECT seq, sensor_id, best.seq AS best_seq, best.ts AS best_ts, best.vc AS best_vc FROM b
"""

RUNNING_TOTAL_SQL = """
SELECT seq, ts, CAST(sum(vc) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) AS BIGINT) AS total
FROM sensor_readings WHERE sensor_id = 'wl-0000-0001' AND vc IS NOT NULL
"""

RUNNING_TOP_K_SQL = """
SELECT seq, sensor_id,
       list_slice(list_reverse_sort(list(vc) OVER (PARTITION BY sensor_id ORDER BY seq
                  ROWS UNBOUNDED PRECEDING)), 1, 3) AS top_vc
FROM sensor_readings WHERE vc IS NOT NULL
"""

TOP_K_LEVELS_SQL = """
SELECT sensor_id, list_slice(list_reverse_sort(list(vc)), 1, 3) AS top_vc
FROM sensor_readings WHERE vc IS NOT NULL GROUP BY 1
"""

COUNT_WINDOW_TUMBLING_SQL = """
WITH n AS (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY seq) AS rn
           FROM sensor_readings WHERE vc IS NOT NULL)
SELECT sensor_id, CAST((rn - 1) // 5 + 1 AS BIGINT) AS window_no, min(seq) AS first_seq,
       arg_min(ts, seq) AS first_ts, CAST(sum(vc) AS BIGINT) AS vc_sum
FROM n GROUP BY sensor_id, (rn - 1) // 5 HAVING count(*) = 5
"""

COUNT_WINDOW_SLIDING_SQL = """
WITH n AS (SELECT *, row_number() OVER w AS rn,
                  sum(vc) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS s
           FROM sensor_readings WHERE vc IS NOT NULL
           WINDOW w AS (PARTITION BY sensor_id ORDER BY seq))
SELECT sensor_id, seq, rn AS row_no, CAST(s AS BIGINT) AS vc_sum FROM n WHERE rn % 2 = 0
"""

SENSOR_JUMP_ALERT_SQL = """
WITH p AS (SELECT seq, sensor_id, ts, vc, lag(vc) OVER (PARTITION BY sensor_id ORDER BY seq) AS prev_vc
           FROM sensor_readings WHERE vc IS NOT NULL)
SELECT * FROM p WHERE abs(vc - prev_vc) > 10
"""

DELAYED_NOTICE_SQL = """
SELECT sensor_id, make_timestamp((epoch_us(arrival_ts) // 1000 + 5000) * 1000) AS fire_at, count(*) AS requests
FROM sensor_readings GROUP BY 1, 2
"""

EVENT_DEADLINE_SQL = """
SELECT DISTINCT sensor_id, make_timestamp((ts + 5) * 1000000) AS fire_at FROM sensor_readings
"""

KEY_HEARTBEAT_SQL = """
WITH s AS (SELECT sensor_id, epoch_us(min(arrival_ts)) AS f, epoch_us(max(arrival_ts)) AS l
           FROM sensor_readings GROUP BY 1)
SELECT sensor_id, k AS tick_no, make_timestamp(f + k * 200000) AS tick_at
FROM s, LATERAL range(1, (l - f) // 200000 + 1) r(k)
"""
