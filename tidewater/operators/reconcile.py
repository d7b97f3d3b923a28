"""Two-log reconciliation: payments matched with receipts by transaction id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def payments_of(order_events: DataFrame) -> DataFrame:
    """Payment rows: event_type exactly 'pay' with a non-empty tx_id."""
    return order_events.where((F.col("event_type") == "pay") & (F.col("tx_id") != ""))


def match_payments(order_events: DataFrame, receipts: DataFrame) -> DataFrame:
    """Inner equi-join on tx_id; repeated rows multiply as in any join.

    Catalyst picks the join: a broadcast only when the runtime size of a
    side is under the broadcast threshold, otherwise a shuffle join on
    tx_id, whose values are unique per order and so spread evenly.
    """
    pay = payments_of(order_events).select("order_id", "tx_id",
                                           F.col("event_time").alias("pay_time"))
    rec = receipts.select("tx_id", F.col("event_time").alias("receipt_time"), "pay_channel")
    return pay.join(rec, "tx_id", "inner").select(
        "order_id", "tx_id", "pay_time", "receipt_time", "pay_channel")


def unmatched(order_events: DataFrame, receipts: DataFrame) -> DataFrame:
    """Payments with no receipt and receipts with no payment (anti-joins)."""
    pay = payments_of(order_events)
    lonely_pay = pay.join(receipts.select("tx_id"), "tx_id", "left_anti").select(
        F.lit("payment").alias("side"), "tx_id", "order_id", "event_time",
        F.lit(None).cast("string").alias("pay_channel"))
    lonely_rec = receipts.join(pay.select("tx_id"), "tx_id", "left_anti").select(
        F.lit("receipt").alias("side"), "tx_id", F.lit(None).cast("bigint").alias("order_id"),
        "event_time", "pay_channel")
    return lonely_pay.unionByName(lonely_rec)


def settlement(order_events: DataFrame, receipts: DataFrame) -> DataFrame:
    """One row per order: when it was created, paid and receipted, and its state.

    Only payments are joined, by their transaction ids, which spread evenly;
    orders' other rows, which have no id, go straight to the aggregate.
    """
    first = receipts.groupBy("tx_id").agg(F.min("event_time").alias("receipt_time"))
    payments = order_events.where("event_type = 'pay'")
    paid = payments_of(order_events).select("order_id", "tx_id").distinct().join(first, "tx_id").select("order_id", "receipt_time")
    created = order_events.where("event_type = 'create'").select("order_id", F.col("event_time").alias("create_time"))
    steps = created.unionByName(payments.select("order_id", F.col("event_time").alias("pay_time")), allowMissingColumns=True) \
        .unionByName(paid, allowMissingColumns=True)
    times = ["create_time", "pay_time", "receipt_time"]
    status = F.when(F.col("receipt_time").isNotNull(), "settled").when(F.col("pay_time").isNotNull(), "paid").otherwise("unpaid")
    return steps.groupBy("order_id").agg(*[F.min(name).alias(name) for name in times]).withColumn("status", status)
