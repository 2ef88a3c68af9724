"""Starting and bounding streaming queries."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Keys in state (order ids, words, windows) grow with the stream; this store keeps them on disk.
ROCKSDB_STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
}


def run(
    writer: DataStreamWriter,
    trigger: dict | None = None,
    timeout_s: float | None = None,
    stop_when_idle: bool = True,
    settings: dict[str, str] | None = None,
    spark: SparkSession | None = None,
) -> StreamingQuery:
    """Start a query and wait for it.

    ``trigger`` defaults to ``{"availableNow": True}``: process everything present, then
    stop, which suits scheduled runs.  With a periodic trigger such as
    ``{"processingTime": "1 second"}`` the query checkpoints on that period; it is stopped
    once all present input is processed when ``stop_when_idle``, and otherwise runs until it
    is stopped.  There is no time limit unless ``timeout_s`` sets one; a query that reaches
    it is stopped and ``TimeoutError`` raised, as its output is then incomplete.  Failures
    inside the query are raised here.  State is kept in RocksDB; ``settings`` are further SQL
    settings for the query's first start.
    """
    trigger = trigger or {"availableNow": True}
    session = spark or SparkSession.active()
    query = _start(writer.trigger(**trigger), ROCKSDB_STATE_STORE | (settings or {}), session)
    if "processingTime" in trigger and stop_when_idle:
        query.processAllAvailable()
        query.stop()
    elif timeout_s is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_s):
        query.stop()
        raise TimeoutError(f"streaming query stopped after {timeout_s} s with input left")
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
    return query


def _start(writer: DataStreamWriter, settings: dict[str, str], spark: SparkSession) -> StreamingQuery:
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        return writer.start()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
