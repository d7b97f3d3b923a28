"""Reports over the shop click log (``user_behavior``).

A page view is a row whose behavior is exactly ``'pv'``; dirty variants
such as ``'PV'`` or ``'pv '`` and nulls are other behaviours.  Redelivered
rows count every time they appear.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.timefn import day_of, hour_start
from tidewater.operators.reports import count_by, top_k_per_group
from tidewater.operators.scan import Scan, ordered_scan
from tidewater.operators.sessions import gap_sessions
from tidewater.sinks.files import delivered
from tidewater.sources.tables import read_table

PAGE_VIEW = "pv"


def page_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "user_behavior").where(F.col("behavior") == PAGE_VIEW)


def page_view_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: ``metric='pv'`` and the number of page-view rows."""
    return page_views(spark, tables_dir).agg(F.count(F.lit(1)).alias("page_views")) \
        .select(F.lit("pv").alias("metric"), "page_views")


def unique_visitor_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: ``metric='uv'`` and the number of distinct page-viewing users.

    Distinct users are found by a two-level aggregate (per task, then per
    user after one shuffle by user), not by gathering ids in one place.
    """
    return page_views(spark, tables_dir).select("user_id").distinct() \
        .agg(F.count(F.lit(1)).alias("unique_visitors")) \
        .select(F.lit("uv").alias("metric"), "unique_visitors")


def hourly_page_views_uv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views and exact unique visitors per UTC hour of event time."""
    pv = page_views(spark, tables_dir).select(hour_start(F.col("ts")).alias("hour_start"),
                                              "user_id")
    per_user = pv.groupBy("hour_start", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("hour_start").agg(
        F.sum("n").cast("bigint").alias("page_views"),
        F.count(F.lit(1)).alias("unique_visitors"))


def approx_hourly_unique_visitors(spark: SparkSession, tables_dir: str,
                                  rsd: float = 0.01) -> DataFrame:
    """Page views and a HyperLogLog++ estimate of unique visitors per hour.

    The sketch is merged from per-task partial states, so its size per hour
    is fixed whatever the number of users, and the estimate does not depend
    on how rows are split or ordered.  ``rsd`` is the relative standard
    deviation of the estimate.
    """
    pv = page_views(spark, tables_dir).select(hour_start(F.col("ts")).alias("hour_start"),
                                              "user_id")
    return pv.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("page_views"),
        F.approx_count_distinct("user_id", rsd).cast("double").alias("unique_visitors_est"))


def hourly_top_items(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` most viewed items per hour; ties go to the smaller item id."""
    views = count_by(page_views(spark, tables_dir)
                     .select(hour_start(F.col("ts")).alias("hour_start"), "item_id"),
                     ["hour_start", "item_id"], "views")
    ranked = top_k_per_group(views, ["hour_start"],
                             [F.col("views").desc(), F.col("item_id").asc()], k)
    return ranked.select("hour_start", "rank", "item_id", "views")


def category_behavior_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per (category_id, behavior) as stored, nulls as their own groups."""
    return count_by(read_table(spark, tables_dir, "user_behavior"),
                    ["category_id", "behavior"], "events")


def deduplicated_clicks(clicks: DataFrame) -> DataFrame:
    """Each click once, with its first arrival's ``log_offset`` and its UTC ``event_day``.

    Rows equal in everything but their place in the log are deliveries of one
    click, however far apart; nulls are equal. Copies are dropped in each task
    before the shuffle, so a click sent many times costs no more than others.
    """
    click = ["user_id", "item_id", "category_id", "behavior", "ts"]
    once = clicks.groupBy(*click).agg(F.min("log_offset").alias("log_offset"))
    return once.select("log_offset", *click, F.date_from_unix_date(F.floor(F.col("ts") / F.lit(86400)).cast("int")).alias("event_day"))


def deduplicated_click_log(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The click log without repeated deliveries, written by event day to
    ``output_dir`` or a new working folder."""
    return delivered(deduplicated_clicks(read_table(spark, tables_dir, "user_behavior")), output_dir, "clean_clicks", folders="event_day")


def user_sessions(spark: SparkSession, tables_dir: str, gap: int = 1800) -> DataFrame:
    """Event-time sessions per user, cut by more than ``gap`` seconds of silence."""
    clicks = read_table(spark, tables_dir, "user_behavior")
    sessions = gap_sessions(
        clicks, ["user_id"], "ts", F.col("ts") + F.lit(gap),
        {"events": F.lit(1), "page_views": (F.col("behavior") == PAGE_VIEW).cast("int")})
    return sessions.select(
        "user_id",
        F.timestamp_seconds("session_start").alias("session_start"),
        F.timestamp_seconds("session_end").alias("session_end"),
        "events", F.coalesce("page_views", F.lit(0)).cast("bigint").alias("page_views"))


def running_page_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After each page view in log order, the number of page views so far.

    A global running count is computed by the bucketed scan, so the log is
    split into offset ranges instead of being sorted in a single task.
    """
    pv = page_views(spark, tables_dir).select("log_offset")
    return ordered_scan(pv, [], ["log_offset"], [Scan("page_views", "sum", F.lit(1))]) \
        .select("log_offset", F.col("page_views").cast("bigint"))


def running_unique_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After each page view in log order, the distinct page-viewing users so far.

    A user adds one at their first page view.  First views come from a
    per-user minimum (partial aggregation absorbs the hot crawler account)
    and are added to the page views as marker rows that sort just before
    the view they mark; one running sum over the union counts the markers,
    so the page views are shuffled once (for the scan) and never joined.
    """
    pv = page_views(spark, tables_dir).select("log_offset", "user_id")
    views = pv.select("log_offset", F.lit(1).alias("_kind"), F.lit(0).alias("_new"))
    firsts = pv.groupBy("user_id").agg(F.min("log_offset").alias("log_offset")) \
        .select("log_offset", F.lit(0).alias("_kind"), F.lit(1).alias("_new"))
    scanned = ordered_scan(views.unionByName(firsts), [], ["log_offset", "_kind"],
                           [Scan("unique_visitors", "sum", F.col("_new"))])
    return scanned.where(F.col("_kind") == 1) \
        .select("log_offset", F.col("unique_visitors").cast("bigint"))


def visitor_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of the visitors first seen on a day came back on each later day.

    Page views shrink to one row per user and day first. Every user visits on
    their first day, so the size of a cohort is its visitors on day 0.
    """
    visits = page_views(spark, tables_dir).select("user_id", day_of(F.col("ts")).alias("_day")).distinct()
    first = F.min("_day").over(Window.partitionBy("user_id"))
    days = count_by(visits.select(first.alias("cohort_day"), F.datediff("_day", first).alias("day_no")), ["cohort_day", "day_no"], "visitors")
    size = F.max(F.when(F.col("day_no") == 0, F.col("visitors"))).over(Window.partitionBy("cohort_day"))
    return days.withColumn("cohort_size", size).withColumn("retention", F.col("visitors") / F.col("cohort_size"))


# Expected-result SQL (DuckDB dialect, tables as views named after them) stating
# what the exact jobs above return; the test suite compares both.

PAGE_VIEW_COUNT_SQL = """
SELECT 'pv' AS metric, count(*) AS page_views FROM user_behavior WHERE behavior = 'pv'
"""

UNIQUE_VISITOR_COUNT_SQL = """
SELECT 'uv' AS metric, count(DISTINCT user_id) AS unique_visitors
FROM user_behavior WHERE behavior = 'pv'
"""

HOURLY_PAGE_VIEWS_UV_SQL = """
SELECT make_timestamp((ts - ((ts % 3600) + 3600) % 3600) * 1000000) AS hour_start,
       count(*) AS page_views, count(DISTINCT user_id) AS unique_visitors
FROM user_behavior WHERE behavior = 'pv' GROUP BY 1
"""

HOURLY_TOP_ITEMS_SQL = """
WITH v AS (
  SELECT make_timestamp((ts - ((ts % 3600) + 3600) % 3600) * 1000000) AS hour_start,
         item_id, count(*) AS views
  FROM user_behavior WHERE behavior = 'pv' GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY hour_start ORDER BY views DESC, item_id) AS rank
      FROM v)
SELECT hour_start, CAST(rank AS INTEGER) AS rank, item_id, views FROM r WHERE rank <= 3
"""

CATEGORY_BEHAVIOR_COUNTS_SQL = """
SELECT category_id, behavior, count(*) AS events FROM user_behavior GROUP BY 1, 2
"""

USER_SESSIONS_SQL = """
WITH o AS (
  SELECT user_id, ts, behavior,
         CASE WHEN ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) <= 1800 THEN 0 ELSE 1 END AS new
  FROM user_behavior),
s AS (SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY ts, new DESC
                               ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT user_id, make_timestamp(min(ts) * 1000000) AS session_start,
       make_timestamp((max(ts) + 1800) * 1000000) AS session_end,
       count(*) AS events, CAST(count(*) FILTER (WHERE behavior = 'pv') AS BIGINT) AS page_views
FROM s GROUP BY user_id, sid
"""

RUNNING_PAGE_VIEWS_SQL = """
SELECT log_offset, count(*) OVER (ORDER BY log_offset ROWS UNBOUNDED PRECEDING) AS page_views
FROM user_behavior WHERE behavior = 'pv'
"""

RUNNING_UNIQUE_VISITORS_SQL = """
WITH pv AS (SELECT log_offset, user_id FROM user_behavior WHERE behavior = 'pv'),
f AS (SELECT *, CASE WHEN log_offset = min(log_offset) OVER (PARTITION BY user_id)
                     THEN 1 ELSE 0 END AS new FROM pv)
SELECT log_offset, CAST(sum(new) OVER (ORDER BY log_offset ROWS UNBOUNDED PRECEDING) AS BIGINT)
       AS unique_visitors FROM f
"""

DEDUPLICATED_CLICK_LOG_SQL = """
SELECT min(log_offset) AS log_offset, user_id, item_id, category_id, behavior, ts,
       CAST(make_timestamp(ts * 1000000) AS DATE) AS event_day
FROM user_behavior GROUP BY user_id, item_id, category_id, behavior, ts
"""

VISITOR_RETENTION_SQL = """
WITH v AS (SELECT DISTINCT user_id, CAST(make_timestamp(ts * 1000000) AS DATE) AS day FROM user_behavior WHERE behavior = 'pv'),
c AS (SELECT user_id, min(day) AS cohort_day FROM v GROUP BY 1),
s AS (SELECT cohort_day, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT cohort_day, CAST(day - cohort_day AS INTEGER) AS day_no, count(*) AS visitors, cohort_size, count(*) / cohort_size AS retention
FROM v JOIN c USING (user_id) JOIN s USING (cohort_day) GROUP BY cohort_day, day, cohort_size
"""
