"""Word jobs over typed text lines: tokens, counts, running counts and
arrival-time windows and sessions per word.

Words follow ``tidewater.functions.words``: single-space separators after
trailing spaces are dropped, empty words kept, no case folding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.words import explode_words
from tidewater.operators.reports import count_by
from tidewater.operators.scan import Scan, ordered_scan
from tidewater.operators.sessions import gap_sessions
from tidewater.sinks.files import delivered
from tidewater.sources.tables import read_table


def _lines(spark, tables_dir):
    return read_table(spark, tables_dir, "word_lines")


def word_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per word occurrence: line_id, pos (from 1), word and one."""
    return explode_words(_lines(spark, tables_dir), keep=("line_id",)) \
        .withColumn("one", F.lit(1))


def batch_word_count(spark: SparkSession, tables_dir: str,
                     output_dir: str | None = None) -> DataFrame:
    """Occurrences of every distinct word; written to ``output_dir``
    or a new working folder."""
    counts = count_by(explode_words(_lines(spark, tables_dir)), ["word"], "count")
    return delivered(counts, output_dir, "word_counts")


def running_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each occurrence, in (line_id, pos) order, the count of its word so far.

    Frequent words are hot keys; the bucketed scan splits each word's
    occurrences by line ranges so no word lands in a single task.
    """
    tokens = explode_words(_lines(spark, tables_dir), keep=("line_id",))
    out = ordered_scan(tokens, ["word"], ["line_id", "pos"],
                       [Scan("running_count", "sum", F.lit(1))])
    return out.select("line_id", "pos", "word", F.col("running_count").cast("bigint"))


def _timed_tokens(spark, tables_dir):
    return explode_words(_lines(spark, tables_dir), keep=("arrival_ts",))


def arrival_tumbling_words(spark: SparkSession, tables_dir: str,
                           size: str = "10 seconds") -> DataFrame:
    """Occurrences per word and 10-second arrival window."""
    t = _timed_tokens(spark, tables_dir).withColumn("_w", F.window("arrival_ts", size))
    return count_by(t, ["word", "_w"], "count").select(
        "word", F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
        "count")


def arrival_sliding_words(spark: SparkSession, tables_dir: str, size: str = "6 seconds",
                          slide: str = "3 seconds") -> DataFrame:
    """Occurrences per word in 6-second arrival windows every 3 seconds,
    with the count and the sum of the per-word value 1."""
    t = _timed_tokens(spark, tables_dir).withColumn("_w", F.window("arrival_ts", size, slide)) \
        .withColumn("one", F.lit(1))
    return t.groupBy("word", "_w").agg(F.count(F.lit(1)).alias("count"),
                                       F.sum("one").cast("bigint").alias("total")) \
        .select("word", F.col("_w.start").alias("window_start"),
                F.col("_w.end").alias("window_end"), "count", "total")


def arrival_session_words(spark: SparkSession, tables_dir: str, gap_s: int = 5) -> DataFrame:
    """Occurrences per word in arrival-time sessions that end after
    ``gap_s`` seconds without the word."""
    t = _timed_tokens(spark, tables_dir).withColumn("_t", F.unix_micros("arrival_ts"))
    s = gap_sessions(t, ["word"], "_t", F.col("_t") + F.lit(gap_s * 1_000_000), {"count": F.lit(1)})
    return s.select("word", F.timestamp_micros("session_start").alias("session_start"),
                    F.timestamp_micros("session_end").alias("session_end"), "count")


# Expected-result SQL (DuckDB dialect) for the jobs above.  WORDS_CTE splits lines
# into (line_id, arrival_ts, pos, word) by the same rule.

WORDS_CTE = """
WITH split AS (
  SELECT line_id, arrival_ts,
         CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN CAST([] AS VARCHAR[])
              ELSE string_split(rtrim(line, ' '), ' ') END AS w
  FROM word_lines),
words AS (
  SELECT line_id, arrival_ts, CAST(generate_subscripts(w, 1) AS INTEGER) AS pos, unnest(w) AS word
  FROM split)
"""

WORD_TOKENS_SQL = WORDS_CTE + "SELECT line_id, pos, word, 1 AS one FROM words"

BATCH_WORD_COUNT_SQL = WORDS_CTE + "SELECT word, count(*) AS count FROM words GROUP BY 1"

RUNNING_WORD_COUNT_SQL = WORDS_CTE + """
SELECT line_id, pos, word,
       row_number() OVER (PARTITION BY word ORDER BY line_id, pos) AS running_count FROM words
"""

ARRIVAL_TUMBLING_WORDS_SQL = WORDS_CTE + """
, t AS (SELECT word, epoch_us(arrival_ts) AS us FROM words)
SELECT word, make_timestamp(us - ((us % 10000000) + 10000000) % 10000000) AS window_start,
       make_timestamp(us - ((us % 10000000) + 10000000) % 10000000 + 10000000) AS window_end,
       count(*) AS count
FROM t GROUP BY 1, 2, 3
"""

ARRIVAL_SLIDING_WORDS_SQL = WORDS_CTE + """
, t AS (SELECT word, epoch_us(arrival_ts) AS us FROM words),
s AS (SELECT word, us - ((us % 3000000) + 3000000) % 3000000 - k * 3000000 AS st
      FROM t, range(0, 2) r(k))
SELECT word, make_timestamp(st) AS window_start, make_timestamp(st + 6000000) AS window_end,
       count(*) AS count, CAST(count(*) AS BIGINT) AS total
FROM s GROUP BY 1, 2, 3
"""

ARRIVAL_SESSION_WORDS_SQL = WORDS_CTE + """
, t AS (SELECT word, epoch_us(arrival_ts) AS us FROM words),
o AS (SELECT word, us, CASE WHEN us - lag(us) OVER (PARTITION BY word ORDER BY us) <= 5000000
                            THEN 0 ELSE 1 END AS new FROM t),
s AS (SELECT *, sum(new) OVER (PARTITION BY word ORDER BY us, new DESC ROWS UNBOUNDED PRECEDING)
             AS sid FROM o)
SELECT word, make_timestamp(min(us)) AS session_start, make_timestamp(max(us) + 5000000) AS session_end,
       count(*) AS count FROM s GROUP BY word, sid
"""
