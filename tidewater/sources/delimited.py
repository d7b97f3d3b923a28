"""Delimited log records (``a,b,c`` or ``a b c``) into typed rows.

Files are read with an explicit schema and ``FAILFAST``, so a short line or
a bad number stops the job instead of becoming a silent null; a line column
already in a DataFrame is parsed with ``from_csv``. Where a log may hold broken
lines, ``split_clicks`` sets them aside instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.feed import INTEGER_PATTERN

# Record layouts of the raw logs, as Spark DDL, in file column order.
RECORD_SCHEMAS: dict[str, str] = {
    "sensor": "id string, ts bigint, vc int",
    "user_behavior": "user_id bigint, item_id bigint, category_id int, behavior string, "
                     "timestamp bigint",
    "marketing": "user_id bigint, behavior string, channel string, timestamp bigint",
    "order": "order_id bigint, event_type string, tx_id string, event_time bigint",
    "receipt": "tx_id string, pay_channel string, event_time bigint",
    "ad_click": "user_id bigint, ad_id bigint, province string, city string, timestamp bigint",
    "login": "user_id bigint, ip string, event_type string, event_time bigint",
}


@contextmanager
def split_clicks(lines: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
    """(typed clicks, unreadable lines) of a click log with one ``line`` per click.

    A line is readable if commas cut it into exactly five fields, with whole
    numbers that fit their types in all but the behaviour, which may be any text.
    Lines are read and parsed once for both frames; the parsed rows stay on the
    executors' disks until the ``with`` block ends.
    """
    types = [field.split() for field in RECORD_SCHEMAS["user_behavior"].split(", ")]
    parts = [F.get("_parts", F.lit(i)) for i in range(len(types))]
    fields = [(part if kind == "string" else F.when(part.rlike(INTEGER_PATTERN), part.try_cast(kind))).alias(name)
              for part, (name, kind) in zip(parts, types, strict=True)]
    readable = F.size("_parts") == len(types)
    for name, _ in types:
        readable &= F.col(name).isNotNull()
    parsed = lines.select("line", F.split("line", ",", -1).alias("_parts")).select("line", "_parts", *fields) \
        .withColumn("_readable", F.coalesce(readable, F.lit(False)))
    parsed = parsed.select("_readable", F.when(~F.col("_readable"), F.col("line")).alias("line"), *[name for name, _ in types]).persist(StorageLevel.DISK_ONLY)
    try:
        yield parsed.where("_readable").drop("_readable", "line").withColumnRenamed("timestamp", "ts"), parsed.where("NOT _readable").select("line")
    finally:
        parsed.unpersist()


def read_records(spark: SparkSession, path: str, record: str, sep: str = ",",
                 empty_as_empty: bool = True) -> DataFrame:
    """Read a headerless delimited log with the layout ``record``.

    ``empty_as_empty`` keeps an empty field as the empty string (as the logs
    write an unpaid order's transaction id) instead of null.
    """
    df = spark.read.schema(RECORD_SCHEMAS[record]).option("mode", "FAILFAST") \
        .option("sep", sep).option("header", "false").csv(path)
    if not empty_as_empty:
        return df
    # A delimited file has no null; Spark reads an empty text field as null.
    return df.select(*[F.coalesce(F.col(f.name), F.lit("")).alias(f.name)
                       if f.dataType.simpleString() == "string" else F.col(f.name)
                       for f in df.schema.fields])


def parse_record(line: Column, record: str, sep: str = ",") -> Column:
    """Struct of the fields of one delimited line with the layout ``record``."""
    return F.from_csv(line, RECORD_SCHEMAS[record], {"sep": sep, "mode": "FAILFAST"})
