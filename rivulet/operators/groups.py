"""The caller's own functions over groups: whole and in order, or merged pair by pair."""

from __future__ import annotations

import pickle
from collections import namedtuple
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import groupby, islice
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Result rows sent on at a time.
SENT_ROWS = 10_000


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of Arrow batches as named tuples, one at a time."""
    row = None
    for batch in batches:
        row = row or namedtuple("Row", batch.schema.names, rename=True)._make
        yield from map(row, zip(*(c.to_pylist() for c in batch.columns), strict=True))


def in_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows packed into Arrow batches of a fixed schema."""
    while some := list(islice(rows, SENT_ROWS)):
        columns = [pa.array(c, f.type) for c, f in zip(zip(*some, strict=True), schema, strict=True)]
        yield pa.RecordBatch.from_arrays(columns, schema=schema)


def arrow_schema(df: DataFrame, ddl: str) -> pa.Schema:
    """The Arrow form of a schema string."""
    return df.sparkSession.createDataFrame([], ddl).toArrow().schema


def each_group(
    df: DataFrame, key: str, order: list[str], fn: Callable[[Any, Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Hand each group of ``key``, whole, once and sorted by ``order``, to ``fn(key, rows)``.

    ``fn`` yields result rows of ``schema``.  ``rows`` are named tuples read one by one from the
    sorted partition, so no group is ever held in memory; rows that ``fn`` leaves unread are
    skipped.  A null key is a group.  All rows of a group pass through one task, as ``fn`` may
    depend on any of them.
    """
    columns = [key, *(c for c in df.columns if c != key)]
    out = arrow_schema(df, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(rows_of(batches), key=itemgetter(0))
        yield from in_batches((row for k, rows in groups for row in fn(k, rows)), out)

    return df.select(*columns).repartition(F.col(key)).sortWithinPartitions(key, *order).mapInArrow(run, schema)


def fold_by_key(
    df: DataFrame, key: str, start: Callable[[tuple], Any], merge: Callable[[Any, Any], Any],
    finish: Callable[[Any, Any], tuple], schema: str, held: int = 100_000,
) -> DataFrame:
    """Merge all records of each key into one by the caller's pairwise fold.

    ``start(row)`` makes a record of a row (a named tuple), ``merge(a, b)`` makes one record of
    two, and ``finish(key, record)`` gives the result row.  Records are merged in any pairs and
    any order.  Every task merges its own rows first, holding up to ``held`` keys at a time, so
    a key that a third of all rows carry is shuffled as a few records a task.
    """
    columns = [key, *(c for c in df.columns if c != key)]
    kind = df.schema[key].dataType.simpleString()
    half, out = arrow_schema(df, f"key {kind}, record binary"), arrow_schema(df, schema)

    def within_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def merged() -> Iterator[tuple]:
            records: dict[Any, Any] = {}
            for row in rows_of(batches):
                one = start(row)
                records[row[0]] = merge(records[row[0]], one) if row[0] in records else one
                if len(records) > held:
                    yield from ((k, pickle.dumps(r)) for k, r in records.items())
                    records = {}
            yield from ((k, pickle.dumps(r)) for k, r in records.items())

        yield from in_batches(merged(), half)

    def across_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(rows_of(batches), key=itemgetter(0))
        results = (finish(k, reduce(merge, (pickle.loads(r[1]) for r in rows))) for k, rows in groups)
        yield from in_batches(results, out)

    partial = df.select(*columns).mapInArrow(within_task, f"key {kind}, record binary")
    return partial.repartition("key").sortWithinPartitions("key").mapInArrow(across_tasks, schema)
