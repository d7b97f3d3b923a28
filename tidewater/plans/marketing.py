"""Reports over app-marketing events (install funnel by acquisition channel).

Channels and behaviours compare exactly as stored: ``'STOREFRONT'`` and
``'storefront'`` are different channels and a null channel is its own
group.  Event times are epoch milliseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.timefn import day_of, hour_start, millis_to_seconds_floor
from tidewater.operators.reports import count_by, running_counts_by_time
from tidewater.sources.tables import read_table


def channel_behavior_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per (channel, behavior)."""
    return count_by(read_table(spark, tables_dir, "marketing_events"),
                    ["channel", "behavior"], "events")


def behavior_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per behaviour across all channels."""
    return count_by(read_table(spark, tables_dir, "marketing_events"), ["behavior"], "events")


def channel_behavior_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per UTC hour of event time and (channel, behavior)."""
    ev = read_table(spark, tables_dir, "marketing_events")
    hourly = ev.select(hour_start(millis_to_seconds_floor(F.col("ts"))).alias("hour_start"),
                       "channel", "behavior")
    return count_by(hourly, ["hour_start", "channel", "behavior"], "events")


def running_behavior_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each event, the running count of its behaviour (all channels) up to its time."""
    return running_counts_by_time(read_table(spark, tables_dir, "marketing_events"),
                                  ["behavior"], "ts")


def running_channel_behavior_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every event, the count of its (channel, behavior) group up to its time.

    Rows with equal time share one value, so rows are first counted per
    (group, ts); the scan runs over those distinct times and each result is
    then repeated once per original row - no join back to the events.
    """
    return running_counts_by_time(read_table(spark, tables_dir, "marketing_events"),
                                  ["channel", "behavior"], "ts")


def channel_install_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel, the users who downloaded the app, those of them who installed
    it at or after their first download there, and their share.

    A user's last install tells whether any came after the first download, so one
    aggregate per channel and user gives both steps without joining the log to itself.
    """
    def time_of(behavior):
        return F.when(F.col("behavior") == behavior, F.col("ts"))

    users = read_table(spark, tables_dir, "marketing_events").groupBy("channel", "user_id").agg(
        F.min(time_of("download")).alias("download"), F.max(time_of("install")).alias("install"))
    counts = users.where(F.col("download").isNotNull()).groupBy("channel").agg(
        F.count(F.lit(1)).alias("downloaders"), F.count_if(F.col("install") >= F.col("download")).alias("installers"))
    return counts.withColumn("conversion", F.col("installers") / F.col("downloaders"))


def installed_users_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users who have the app at the end of each day, and how many the day gained and lost.

    A user's last event of a day decides; of several at one time, an uninstall
    is the last. The log shrinks to one row per user and day with events before
    days are compared, and to one row per day before they are summed up.
    """
    events = read_table(spark, tables_dir, "marketing_events").where(F.col("behavior").isin("install", "uninstall"))
    removed = F.col("behavior") == "uninstall"
    state = events.groupBy("user_id", day_of(millis_to_seconds_floor(F.col("ts"))).alias("day")).agg(
        F.max_by(~removed, F.struct("ts", removed)).alias("_has"))
    had = F.lag("_has", 1, False).over(Window.partitionBy("user_id").orderBy("day"))
    days = state.withColumn("_had", had).groupBy("day").agg(
        F.count_if(F.col("_has") & ~F.col("_had")).alias("gained"), F.count_if(~F.col("_has") & F.col("_had")).alias("lost"))
    so_far = Window.orderBy("day")
    return days.withColumn("installed_users", F.sum("gained").over(so_far) - F.sum("lost").over(so_far))


# Expected-result SQL (DuckDB dialect) for the jobs above.

CHANNEL_BEHAVIOR_COUNTS_SQL = """
SELECT channel, behavior, count(*) AS events FROM marketing_events GROUP BY 1, 2
"""

BEHAVIOR_COUNTS_SQL = """
SELECT behavior, count(*) AS events FROM marketing_events GROUP BY 1
"""

CHANNEL_BEHAVIOR_HOURLY_SQL = """
SELECT make_timestamp((ts - ((ts % 3600000) + 3600000) % 3600000) * 1000) AS hour_start,
       channel, behavior, count(*) AS events
FROM marketing_events GROUP BY 1, 2, 3
"""

RUNNING_BEHAVIOR_COUNTS_SQL = """
SELECT behavior, ts,
       count(*) OVER (PARTITION BY behavior ORDER BY ts
                      RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_count
FROM marketing_events
"""

RUNNING_CHANNEL_BEHAVIOR_COUNTS_SQL = """
SELECT channel, behavior, ts,
       count(*) OVER (PARTITION BY channel, behavior ORDER BY ts
                      RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_count
FROM marketing_events
"""

CHANNEL_INSTALL_CONVERSION_SQL = """
WITH d AS (SELECT channel, user_id, min(ts) AS first FROM marketing_events WHERE behavior = 'download' GROUP BY 1, 2),
u AS (SELECT d.*, EXISTS (SELECT 1 FROM marketing_events i WHERE i.behavior = 'install' AND i.user_id = d.user_id
                          AND i.channel IS NOT DISTINCT FROM d.channel AND i.ts >= d.first) AS installed FROM d)
SELECT channel, count(*) AS downloaders, count(*) FILTER (WHERE installed) AS installers,
       count(*) FILTER (WHERE installed) / count(*) AS conversion
FROM u GROUP BY 1
"""

INSTALLED_USERS_BY_DAY_SQL = """
WITH e AS (SELECT user_id, ts, behavior, CAST(make_timestamp(ts * 1000) AS DATE) AS day
           FROM marketing_events WHERE behavior IN ('install', 'uninstall')),
d AS (SELECT DISTINCT day FROM e),
l AS (SELECT d.day, user_id, last(behavior ORDER BY ts, behavior) = 'install' AS has FROM d JOIN e ON e.day <= d.day GROUP BY 1, 2),
p AS (SELECT *, coalesce(lag(has) OVER (PARTITION BY user_id ORDER BY day), false) AS had FROM l)
SELECT day, count(*) FILTER (WHERE has AND NOT had) AS gained, count(*) FILTER (WHERE had AND NOT has) AS lost,
       count(*) FILTER (WHERE has) AS installed_users
FROM p GROUP BY 1
"""
