"""Python state functions for ``applyInPandasWithState``.

Each function sees one key's new rows of a micro-batch (possibly in several
pandas chunks) and the key's state, sorts the rows by their order column
and continues the sequence where the previous micro-batch stopped.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd

JUMP_OUTPUT = "seq long, sensor_id string, ts long, vc int, prev_vc int"
JUMP_STATE = "last_seq long, last_vc int"


def jump_alert_state(threshold: int):
    """Alerts when a level differs from the sensor's previous level by more
    than ``threshold``; the state holds the last (seq, vc)."""

    def step(key, chunks: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(chunks), ignore_index=True)
        rows = rows[rows["vc"].notna()].sort_values("seq", kind="stable")
        last_seq, last_vc = (state.get if state.exists else (None, None))
        if rows.empty:
            return
        vc = rows["vc"].astype("int64")
        prev = vc.shift(1)
        if last_vc is not None:
            prev.iloc[0] = last_vc
        hit = (vc - prev).abs() > threshold
        out = rows.loc[hit.fillna(False), ["seq", "sensor_id", "ts", "vc"]].copy()
        out["prev_vc"] = prev[hit.fillna(False)].astype("int64")
        state.update((int(rows["seq"].iloc[-1]), int(vc.iloc[-1])))
        if not out.empty:
            yield out.astype({"seq": "int64", "ts": "int64", "vc": "int32", "prev_vc": "int32"})

    return step
