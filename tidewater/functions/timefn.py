"""Time helpers for integer epoch times and epoch-aligned windows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def window_start(seconds: Column, size: int) -> Column:
    """Start (epoch seconds) of the ``size``-second window holding ``seconds``.

    Exact integer arithmetic aligned to the Unix epoch; ``pmod`` keeps
    negative times in the right window.
    """
    return seconds - F.pmod(seconds, F.lit(size))


def hour_start(seconds: Column) -> Column:
    """UTC timestamp of the start of the hour holding epoch ``seconds``."""
    return F.timestamp_seconds(window_start(seconds, 3600))


def day_of(seconds: Column) -> Column:
    """UTC date of epoch ``seconds``."""
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def millis_to_seconds_floor(millis: Column) -> Column:
    """Whole epoch seconds of an epoch-milliseconds value, rounding down."""
    return F.floor(millis / F.lit(1000)).cast("bigint")
