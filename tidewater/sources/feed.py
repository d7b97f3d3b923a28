"""Parsing raw sensor messages (``sensor_id,ts,vc``) into typed readings.

A line is valid when it splits on commas into exactly three fields or,
holding no comma, on single spaces into exactly three fields; the sensor id
is non-empty and kept exactly as written; ts is ASCII digits with an
optional leading minus that fits a bigint, and vc the same fitting an int.
Nothing is trimmed, so padding, tabs, carriage returns, decimals, empty
fields or non-ASCII digits make a line invalid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Whole-string match of an optionally negative run of ASCII digits.
INTEGER_PATTERN = r"\A-?[0-9]+\z"


def _fields(line: Column) -> Column:
    return F.when(F.instr(line, ",") > 0, F.split(line, ",", -1)).otherwise(F.split(line, " ", -1))


def parse_sensor_line(line: Column) -> Column:
    """Struct (sensor_id, ts, vc) of a valid line, or null for an invalid one."""
    parts = _fields(line)
    sid, ts_s, vc_s = parts.getItem(0), parts.getItem(1), parts.getItem(2)
    ts = F.when(ts_s.rlike(INTEGER_PATTERN), ts_s.try_cast("bigint"))
    vc = F.when(vc_s.rlike(INTEGER_PATTERN), vc_s.try_cast("int"))
    valid = (F.size(parts) == 3) & (F.length(sid) > 0) & ts.isNotNull() & vc.isNotNull()
    return F.when(F.coalesce(valid, F.lit(False)),
                  F.struct(sid.alias("sensor_id"), ts.alias("ts"), vc.alias("vc")))


def split_feed(feed: DataFrame, line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """(valid readings, quarantined messages) of a feed in one pass each.

    Readings keep the feed's position columns; quarantined rows keep the
    message unchanged.  Works on batch and streaming DataFrames alike.
    """
    parsed = feed.withColumn("_r", parse_sensor_line(F.col(line_col)))
    position = [c for c in feed.columns if c != line_col]
    good = parsed.where(F.col("_r").isNotNull()).select(
        *[c for c in position if c != "arrival_ts"], "_r.sensor_id", "_r.ts", "_r.vc",
        *[c for c in position if c == "arrival_ts"])
    bad = parsed.where(F.col("_r").isNull()).drop("_r")
    return good, bad
