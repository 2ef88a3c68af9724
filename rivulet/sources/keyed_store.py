"""Loading records into a store outside Spark, through one connection per partition.

``load_partitions`` takes the caller's own functions, whatever the store.  ``FileStore`` is a
store of this kind in one SQLite file.  All workers must reach the file through a file system
with working locks, such as a shared POSIX mount; object stores have none.
"""

from __future__ import annotations

import sqlite3
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rivulet.operators.groups import arrow_schema, in_batches


def load_partitions(
    df: DataFrame, connect: Callable[[], Any], write: Callable[[Any, list[tuple]], None], close: Callable[[Any], None]
) -> int:
    """Write all rows of ``df`` through ``write(connection, rows)``; returns how many there were.

    Each partition opens one connection before its first rows, and closes it after its last
    and also when a record fails, which fails the job.  A task that failed is repeated, so
    writing a row twice must do no harm.
    """

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        connection, n = connect(), 0
        try:
            for batch in batches:
                write(connection, list(zip(*(c.to_pylist() for c in batch.columns), strict=True)))
                n += batch.num_rows
        finally:
            close(connection)
        yield pa.RecordBatch.from_arrays([pa.array([n], pa.int64())], names=["n"])

    return df.mapInArrow(load, "n long").groupBy().sum("n").first()[0] or 0


@dataclass(frozen=True)
class FileStore:
    """A table ``records`` with one record per key, of which the highest version stays.

    ``columns`` are its column names with SQLite types, the whole-number key first and the
    version last.  Whatever the order in which records are written, and however often, a
    record gives way only to one of a higher version.
    """

    path: str
    columns: dict[str, str]
    wait_s: float = 600

    def create(self) -> None:
        """Make the empty table, or leave the one that is there."""
        key, *rest = self.columns.items()
        self._run(f"CREATE TABLE IF NOT EXISTS records ({key[0]} INTEGER PRIMARY KEY, {', '.join(map(' '.join, rest))})")

    def connect(self) -> sqlite3.Connection:
        """Open a connection; writers of other partitions are waited for."""
        return sqlite3.connect(self.path, timeout=self.wait_s, isolation_level="IMMEDIATE")

    def write(self, connection: sqlite3.Connection, rows: list[tuple]) -> None:
        """Write some records in one transaction."""
        key, *rest = self.columns
        newer = ", ".join(f"{c} = excluded.{c}" for c in rest)
        marks = ", ".join("?" * len(self.columns))
        with connection:
            connection.executemany(
                f"INSERT INTO records VALUES ({marks}) ON CONFLICT ({key}) DO UPDATE SET {newer} WHERE excluded.{rest[-1]} > {rest[-1]}", rows
            )

    def close(self, connection: sqlite3.Connection) -> None:
        """Close a connection."""
        connection.close()

    def _run(self, statement: str) -> list[tuple]:
        connection = self.connect()
        try:
            with connection:
                return connection.execute(statement).fetchall()
        finally:
            connection.close()

    def read(self, spark: SparkSession, schema: str, parts: int | None = None) -> DataFrame:
        """The stored records, read in ranges of the key by as many tasks as there are ``parts``."""
        key = next(iter(self.columns))
        low, high = self._run(f"SELECT coalesce(min({key}), 0), coalesce(max({key}), -1) FROM records")[0]
        parts = parts or spark.sparkContext.defaultParallelism
        step = (high - low) // parts + 1
        ranges = spark.range(low, high + 1, max(step, 1), parts)
        out = arrow_schema(ranges, schema)

        def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            connection = self.connect()
            try:
                for batch in batches:
                    for begin in batch.column(0).to_pylist():
                        query = f"SELECT {', '.join(self.columns)} FROM records WHERE {key} >= ? AND {key} < ?"
                        yield from in_batches(iter(connection.execute(query, (begin, begin + max(step, 1)))), out)
            finally:
                connection.close()

        return ranges.mapInArrow(fetch, schema)
