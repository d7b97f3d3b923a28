"""Per-task mappers with setup and teardown.

``map_with_lifecycle`` runs a user-supplied setup once per task before the
task's rows, maps each Arrow batch, and runs teardown after the rows - also
when the mapping fails - which is the place to open and close a client or
load a model once per task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

from tidewater.shipping import ship_package_code


def map_with_lifecycle(df: DataFrame, schema: str,
                       setup: Callable[[], object],
                       fn: Callable[[object, pd.DataFrame], pd.DataFrame],
                       teardown: Callable[[object], None]) -> DataFrame:
    """Apply ``fn(resource, batch)`` to every batch with a per-task resource."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = setup()
        try:
            for batch in batches:
                yield fn(resource, batch)
        finally:
            teardown(resource)

    ship_package_code()
    return df.mapInPandas(run, schema)


def _no_setup() -> dict:
    from pyspark import TaskContext
    ctx = TaskContext.get()
    return {"partition": ctx.partitionId() if ctx else None}


def _no_teardown(resource: dict) -> None:
    resource.clear()


def suffix_lines(lines: DataFrame, suffix: str = "1") -> DataFrame:
    """``line_id`` and ``text``: each line with ``suffix`` appended, unchanged otherwise."""

    def append(_resource, batch: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"line_id": batch["line_id"],
                             "text": batch["line"].astype(object) + suffix})

    return map_with_lifecycle(lines.select("line_id", "line"), "line_id bigint, text string",
                              _no_setup, append, _no_teardown)
