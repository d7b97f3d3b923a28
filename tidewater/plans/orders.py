"""Order payments against payment-provider receipts.

A payment is an ``order_events`` row with event_type exactly ``'pay'`` and a
non-empty transaction id; ``create`` rows carry an empty id and never
match.  Transaction ids compare exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.reconcile import match_payments, settlement, unmatched
from tidewater.sinks.files import delivered
from tidewater.sources.tables import read_table


def order_receipt_reconciliation(spark: SparkSession, tables_dir: str,
                                 output_dir: str | None = None) -> DataFrame:
    """Every (payment, receipt) pair with equal tx_id, with no time bound,
    written to ``output_dir`` or a new working folder."""
    matches = match_payments(read_table(spark, tables_dir, "order_events"),
                             read_table(spark, tables_dir, "receipt_events"))
    return delivered(matches, output_dir, "payment_matches")


def unmatched_payments_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments without a receipt and receipts without a payment."""
    return unmatched(read_table(spark, tables_dir, "order_events"),
                     read_table(spark, tables_dir, "receipt_events"))


def unpaid_order_timeout(spark: SparkSession, tables_dir: str, timeout_s: int = 900) -> DataFrame:
    """Orders not paid within ``timeout_s`` seconds of creation, or never paid."""
    ev = read_table(spark, tables_dir, "order_events")
    per_order = ev.groupBy("order_id").agg(
        F.min(F.when(F.col("event_type") == "create", F.col("event_time"))).alias("create_time"),
        F.min(F.when(F.col("event_type") == "pay", F.col("event_time"))).alias("first_pay_time"))
    return per_order.where(
        F.col("create_time").isNotNull()
        & (F.col("first_pay_time").isNull()
           | (F.col("first_pay_time") > F.col("create_time") + F.lit(timeout_s))))


def order_settlement_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each order is unpaid, paid without a receipt, or settled."""
    return settlement(read_table(spark, tables_dir, "order_events"), read_table(spark, tables_dir, "receipt_events"))


# Expected-result SQL (DuckDB dialect) for the jobs above.

ORDER_RECEIPT_RECONCILIATION_SQL = """
SELECT o.order_id, o.tx_id, o.event_time AS pay_time, r.event_time AS receipt_time, r.pay_channel
FROM order_events o JOIN receipt_events r ON o.tx_id = r.tx_id
WHERE o.event_type = 'pay' AND o.tx_id <> ''
"""

UNMATCHED_PAYMENTS_RECEIPTS_SQL = """
WITH pay AS (SELECT * FROM order_events WHERE event_type = 'pay' AND tx_id <> '')
SELECT 'payment' AS side, tx_id, order_id, event_time, CAST(NULL AS VARCHAR) AS pay_channel
FROM pay WHERE NOT EXISTS (SELECT 1 FROM receipt_events r WHERE r.tx_id = pay.tx_id)
UNION ALL
SELECT 'receipt', tx_id, CAST(NULL AS BIGINT), event_time, pay_channel
FROM receipt_events r WHERE NOT EXISTS (SELECT 1 FROM pay WHERE pay.tx_id = r.tx_id)
"""

UNPAID_ORDER_TIMEOUT_SQL = """
WITH o AS (
  SELECT order_id, min(event_time) FILTER (WHERE event_type = 'create') AS create_time,
         min(event_time) FILTER (WHERE event_type = 'pay') AS first_pay_time
  FROM order_events GROUP BY 1)
SELECT * FROM o WHERE create_time IS NOT NULL
  AND (first_pay_time IS NULL OR first_pay_time > create_time + 900)
"""

ORDER_SETTLEMENT_STATUS_SQL = """
WITH r AS (SELECT o.order_id, min(r.event_time) AS receipt_time
           FROM order_events o JOIN receipt_events r ON o.tx_id = r.tx_id
           WHERE o.event_type = 'pay' AND o.tx_id <> '' GROUP BY 1),
o AS (SELECT order_id, min(event_time) FILTER (WHERE event_type = 'create') AS create_time,
             min(event_time) FILTER (WHERE event_type = 'pay') AS pay_time
      FROM order_events WHERE event_type IN ('create', 'pay') GROUP BY 1)
SELECT o.*, r.receipt_time, CASE WHEN r.receipt_time IS NOT NULL THEN 'settled'
                                 WHEN pay_time IS NOT NULL THEN 'paid' ELSE 'unpaid' END AS status
FROM o LEFT JOIN r USING (order_id)
"""
