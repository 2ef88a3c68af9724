"""Custom stateful stream operators, with state kept in Spark's checkpointed state store."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle


def first_per_key_stream(stream: DataFrame, key: str, order: list[str], schema: str) -> DataFrame:
    """Emit each key's first row (earliest in ``order``) once, dropping later rows of the key.

    The state per key is a single flag.  A micro-batch's rows of one key are few (a key
    repeats only through redelivery), so each state call sees a small group.  Each key
    costs one Python call per micro-batch; for many keys prefer ``first_arrivals``, which
    keeps the same state in the JVM.
    """

    def keep_first(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.exists:
            return
        parts = [p for p in pdfs if len(p)]
        if not parts:
            return
        rows = parts[0] if len(parts) == 1 else pd.concat(parts, ignore_index=True)
        if len(rows) > 1:
            rows = rows.sort_values(order, kind="stable").head(1)
        state.update((True,))
        yield rows

    return stream.groupBy(key).applyInPandasWithState(
        keep_first, schema, "seen boolean", "append", GroupStateTimeout.NoTimeout
    )


def first_arrivals(stream: DataFrame, key: str, order: list[str], newest: str | None = None) -> DataFrame:
    """Per ``key``, the whole row earliest in ``order``, kept by a streaming aggregation.

    Built-in JVM state: ``min`` of a struct led by the order columns holds the first row
    per key, with a map-side partial step.  ``first_seen`` and ``last_seen`` are the
    timestamps of the first and latest micro-batch holding the key (a micro-batch's
    ``current_timestamp`` is fixed and replays unchanged), so a key is new in the
    micro-batch where they are equal.  ``brought`` is when the row itself came.  Run it in
    update mode; ``append_new_keys`` appends each key once.  With ``newest``, a column of that
    name with ``newest_`` before it is the greatest value of that column in any row of the key.
    """
    others = [c for c in stream.columns if c != key and c not in order]
    stamped = stream.withColumn("_batch_time", F.current_timestamp())
    firsts = stamped.groupBy(key).agg(
        F.min(F.struct(*order, *others, "_batch_time")).alias("_first"),
        F.min("_batch_time").alias("first_seen"),
        F.max("_batch_time").alias("last_seen"),
        *([F.max(newest).alias(f"newest_{newest}")] if newest else []),
    )
    last = [f"newest_{newest}"] if newest else []
    return firsts.select(key, *[F.col("_first")[c].alias(c) for c in order + others], "first_seen", "last_seen", F.col("_first._batch_time").alias("brought"), *last)


class RunningTotal(StatefulProcessor):
    """Per grouping key, a running sum of ``total`` over rows taken in ``window_start`` order.

    Group by ``(id, id_is_null)`` with the id coalesced, never by a nullable column: on
    PySpark 4.1 a null grouping key makes later keys read the wrong value state.  Emits
    ``(id, id_is_null, window_start, total, running_total)`` per input row.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.sum = handle.getValueState("sum", "sum long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        parts = [p for p in rows if len(p)]
        if not parts:
            return
        batch = pd.concat(parts, ignore_index=True).sort_values("window_start", kind="stable")
        so_far = int(self.sum.get()[0]) if self.sum.exists() else 0
        running = so_far + batch["total"].fillna(0).astype("int64").cumsum()
        self.sum.update((int(running.iloc[-1]),))
        yield pd.DataFrame(
            {
                "id": [key[0]] * len(batch),
                "id_is_null": [bool(key[1])] * len(batch),
                "window_start": batch["window_start"].to_numpy(),
                "total": batch["total"].to_numpy(),
                "running_total": running.to_numpy(),
            }
        )

    def close(self) -> None:
        pass


def running_total_by_key(windows: DataFrame, key: str) -> DataFrame:
    """Per ``key`` (null is one key), each window row with the key's running total so far.

    Runs directly after a windowed aggregation in append mode; the running sum lives in a
    value state of ``transformWithStateInPandas`` (RocksDB state store).
    """
    wrapped = windows.select(
        F.coalesce(F.col(key), F.lit(0)).alias("id"), F.col(key).isNull().alias("id_is_null"), "window_start", "total"
    )
    out = wrapped.groupBy("id", "id_is_null").transformWithStateInPandas(
        RunningTotal(), "id long, id_is_null boolean, window_start long, total long, running_total long", "Append", "None"
    )
    return out.select(
        F.when(~F.col("id_is_null"), F.col("id")).alias(key), "window_start", "total", "running_total"
    )
