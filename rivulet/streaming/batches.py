"""Micro-batch bookkeeping for ``foreachBatch`` jobs: idempotent writes and carried state.

A micro-batch that is replayed after a failure has exactly the same input, so its
outputs are deterministic.  Outputs are written to ``batch_id=N`` folders; a folder whose
write finished is kept as it is, and the state a batch carries to the next one is written
last, marking the batch done.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from rivulet.streaming.runner import run


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` file exists).

    Only the file listing is consulted; no job runs.
    """
    try:
        spark.read.text(f"{path}/_SUCCESS")
        return True
    except AnalysisException:
        return False


def write_once(df: DataFrame, path: str, stateful: bool = False) -> None:
    """Write ``df`` as Parquet to ``path`` unless an earlier attempt already finished.

    A replayed micro-batch has the same input, so a finished output is kept as it is:
    a stream reading the folder never sees it replaced.  A ``stateful`` query's micro-batch is
    computed all the same.
    """
    if not committed(df.sparkSession, path):
        df.write.mode("overwrite").parquet(path)
    elif stateful:
        run_through(df)


def run_through(df: DataFrame) -> None:
    """Compute a micro-batch whose result is already stored, as Spark's state must move on with every batch."""
    df.write.format("noop").mode("overwrite").save()


def earlier_batch(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """Rows that the micro-batch before this one wrote under ``path``; none for the first batch.

    Fails when they are missing: going on without them would restart totals and maxima.
    """
    if batch_id == 0:
        return None
    try:
        return spark.read.parquet(f"{path}/batch_id={batch_id - 1}")
    except AnalysisException as error:
        raise RuntimeError(f"carried state of micro-batch {batch_id - 1} is missing under {path}") from error


def check_order(in_order: bool, batch_id: int, what: str) -> None:
    """Fail when a micro-batch goes back behind earlier ones, as its results would be wrong."""
    if not in_order:
        raise ValueError(f"micro-batch {batch_id} goes back in {what}: files must land in the order of their records")


def run_once_per_batch(
    stream: DataFrame, out: str, checkpoint: str, work: Callable[[DataFrame, int], None], state: str,
    trigger: dict | None = None,
) -> None:
    """Run ``work(batch, batch_id)`` for every micro-batch, each batch to completion once.

    ``work`` must write the carried state ``out/<state>/batch_id=N`` last: its presence
    marks the batch as done, so a replay of a finished batch is skipped.
    """
    spark = stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        if committed(spark, f"{out}/{state}/batch_id={batch_id}"):
            return
        work(batch, batch_id)

    run(stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint), trigger)
