"""JSON records of sensor readings.

A reading is encoded as ``{"id":...,"ts":...,"vc":...}``: fields in that
order, no white space, standard string escaping, integers as JSON numbers
and the vc field left out when it is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

READING_JSON_SCHEMA = "id string, ts bigint, vc int"


def reading_json(sensor_id: Column | str = "sensor_id", ts: Column | str = "ts",
                 vc: Column | str = "vc") -> Column:
    """JSON text of one reading."""
    col = lambda c: F.col(c) if isinstance(c, str) else c
    return F.to_json(F.struct(col(sensor_id).alias("id"), col(ts).alias("ts"),
                              col(vc).alias("vc")))


def parse_reading_json(text: Column | str) -> Column:
    """Struct (id, ts, vc) decoded from a reading's JSON text."""
    return F.from_json(F.col(text) if isinstance(text, str) else text, READING_JSON_SCHEMA)
