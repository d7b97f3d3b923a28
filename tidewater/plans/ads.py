"""Ad-click reports: clicks per province and ad, and click-flood blacklists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.reports import count_by, running_counts_by_time
from tidewater.operators.scan import Scan, ordered_scan
from tidewater.sinks.files import delivered
from tidewater.sources.tables import read_table


def ad_click_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per (province, ad_id); provinces compare exactly as stored."""
    return count_by(read_table(spark, tables_dir, "ad_clicks"), ["province", "ad_id"], "clicks")


def running_ad_click_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each click, the running click count of its (province, ad_id) up to its time."""
    return running_counts_by_time(read_table(spark, tables_dir, "ad_clicks"),
                                  ["province", "ad_id"], "ts", "running_clicks")


def ad_click_flood_users(spark: SparkSession, tables_dir: str, limit: int = 100,
                         blacklist_dir: str | None = None) -> DataFrame:
    """Users clicking one ad more than ``limit`` times in a UTC calendar day.

    The flagged (user, ad, day) rows are the blacklist that click reports
    filter against, written to ``blacklist_dir`` or a new working folder.
    """
    clicks = read_table(spark, tables_dir, "ad_clicks").select(
        "user_id", "ad_id",
        F.date_from_unix_date(F.floor(F.col("ts") / F.lit(86400)).cast("int")).alias("day"))
    flagged = count_by(clicks, ["user_id", "ad_id", "day"], "clicks") \
        .where(F.col("clicks") > limit)
    return delivered(flagged, blacklist_dir, "ad_clicks", label="blacklist")


def flood_free_ad_click_counts(spark: SparkSession, tables_dir: str, limit: int = 100) -> DataFrame:
    """Clicks per (province, ad_id) without those of users flooding the ad that day.

    A user with more than ``limit`` clicks on an ad in a UTC day, over all
    provinces, floods it with all of them; ``flood_clicks`` counts these. Clicks
    are read once: counts per province are summed up to the user's day and set
    against that sum.
    """
    day = F.floor(F.col("ts") / F.lit(86400)).alias("day")
    counts = count_by(read_table(spark, tables_dir, "ad_clicks").select("user_id", "ad_id", day, "province"),
                      ["user_id", "ad_id", "day", "province"], "n")
    flood = F.sum("n").over(Window.partitionBy("user_id", "ad_id", "day")) > limit
    return counts.withColumn("_flood", flood).groupBy("province", "ad_id").agg(
        F.sum(F.when(F.col("_flood"), 0).otherwise(F.col("n"))).alias("clicks"),
        F.sum(F.when(F.col("_flood"), F.col("n")).otherwise(0)).alias("flood_clicks"))


def purchase_ad_attribution(spark: SparkSession, tables_dir: str, window: int = 86400) -> DataFrame:
    """Each purchase with the ad its buyer clicked last in the ``window`` seconds before it.

    Clicks and purchases are put in one order per user, clicks first within a
    second, and the latest click so far is carried along. No purchase meets more
    than one click, and a user with very many rows is spread over several tasks.
    """
    clicks = read_table(spark, tables_dir, "ad_clicks").select(
        "user_id", "ts", F.lit(0).alias("_kind"), F.struct("ts", (-F.col("ad_id")).alias("ad")).alias("_click"))
    bought = read_table(spark, tables_dir, "user_behavior").where(F.col("behavior") == "buy").select(
        "user_id", "ts", F.lit(1).alias("_kind"), "log_offset", "item_id")
    scanned = ordered_scan(clicks.unionByName(bought, allowMissingColumns=True), ["user_id"], ["ts", "_kind"],
                           [Scan("_last", "max", F.col("_click"))])
    recent = F.col("_last.ts") >= F.col("ts") - window
    return scanned.where(F.col("_kind") == 1).select(
        "log_offset", "user_id", "item_id", F.col("ts").alias("buy_ts"),
        F.when(recent, -F.col("_last.ad")).alias("ad_id"), F.when(recent, F.col("_last.ts")).alias("click_ts"))


# Expected-result SQL (DuckDB dialect) for the jobs above.

AD_CLICK_COUNTS_SQL = """
SELECT province, ad_id, count(*) AS clicks FROM ad_clicks GROUP BY 1, 2
"""

RUNNING_AD_CLICK_COUNTS_SQL = """
SELECT province, ad_id, ts,
       count(*) OVER (PARTITION BY province, ad_id ORDER BY ts
                      RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_clicks
FROM ad_clicks
"""

AD_CLICK_FLOOD_USERS_SQL = """
SELECT user_id, ad_id, CAST(make_timestamp(ts * 1000000) AS DATE) AS day, count(*) AS clicks
FROM ad_clicks GROUP BY 1, 2, 3 HAVING count(*) > 100
"""

FLOOD_FREE_AD_CLICK_COUNTS_SQL = """
WITH c AS (SELECT *, count(*) OVER (PARTITION BY user_id, ad_id, ts // 86400) > 100 AS flood FROM ad_clicks)
SELECT province, ad_id, count(*) FILTER (WHERE NOT flood) AS clicks,
       count(*) FILTER (WHERE flood) AS flood_clicks
FROM c GROUP BY 1, 2
"""

PURCHASE_AD_ATTRIBUTION_SQL = """
WITH c AS (SELECT user_id, ts, min(ad_id) AS ad_id FROM ad_clicks GROUP BY 1, 2),
b AS (SELECT * FROM user_behavior WHERE behavior = 'buy')
SELECT log_offset, b.user_id, item_id, b.ts AS buy_ts,
       CASE WHEN b.ts - c.ts <= 86400 THEN c.ad_id END AS ad_id, CASE WHEN b.ts - c.ts <= 86400 THEN c.ts END AS click_ts
FROM b ASOF LEFT JOIN c ON b.user_id = c.user_id AND b.ts >= c.ts
"""
