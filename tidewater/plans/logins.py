"""Login-attempt analysis: bursts of failed logins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.bursts import failure_pairs
from tidewater.sources.tables import read_table


def login_failure_bursts(spark: SparkSession, tables_dir: str, max_gap_s: int = 2) -> DataFrame:
    """Pairs of adjacent attempts of a user that are both failures at most
    ``max_gap_s`` seconds apart."""
    return failure_pairs(read_table(spark, tables_dir, "login_events"), max_gap_s)


# Expected-result SQL (DuckDB dialect) for the job above.

LOGIN_FAILURE_BURSTS_SQL = """
WITH o AS (
  SELECT user_id, event_time, event_type,
         lag(event_time) OVER w AS prev_time, lag(event_type) OVER w AS prev_type
  FROM login_events WINDOW w AS (PARTITION BY user_id ORDER BY event_time, event_type))
SELECT user_id, prev_time AS first_time, event_time AS second_time FROM o
WHERE event_type = 'fail' AND prev_type = 'fail' AND event_time - prev_time <= 2
"""
