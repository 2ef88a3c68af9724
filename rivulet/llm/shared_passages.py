"""Substring dedup: remove passages of 13 words or more that an earlier document has too.

Every window of 13 words is sent to the task that owns its hash, packed with many others
into few rows; there the least ``doc_id`` of each window decides which copies go.  Copies
of one window within a batch are settled before anything is sent, so a passage that a third
of all documents share costs one entry per batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.near_duplicates import whole_groups
from rivulet.llm.tables import SENT_IDS, stored, with_columns
from rivulet.llm.words import pieces, windows

PASSAGE_WORDS = 13
# Windows packed at a time.
PACKED = 1 << 20
# Bytes of text whose windows one owner settles in memory, and the most partitions that owners are dealt over.
OWNER_BYTES, MOST_PARTITIONS = 1 << 22, 100_000


def later_copies(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which windows also start in a document of smaller id, and which are the first of their key."""
    order = np.lexsort((docs, keys))
    new = np.ones(len(keys), dtype=bool)
    new[1:] = keys[order][1:] != keys[order][:-1]
    least = docs[order][new][np.cumsum(new) - 1]
    late, first = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    late[order] = docs[order] > least
    first[order[new]] = True
    return late, first


def planes(values: np.ndarray) -> bytes:
    """32-bit numbers with all lowest bytes first, which compresses well."""
    return np.ascontiguousarray(values.astype(np.uint32).view(np.uint8).reshape(-1, 4).T).tobytes()


def packed(owner: np.ndarray, keys: np.ndarray | None, docs: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
    """One row per owner with all its entries; settled copies need no keys."""
    order = np.argsort(owner, kind="stable")
    owner, docs, starts = owner[order], docs[order], starts[order]
    keys = keys[order] if keys is not None else np.zeros(0, dtype=np.uint64)
    first = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]])) if len(owner) else np.zeros(0, dtype=np.int64)
    cuts = list(zip(first.tolist(), [*first[1:].tolist(), len(owner)], strict=False))
    columns = [
        pa.array(owner[first], pa.int32()),
        pa.array([keys[a:b].tobytes() for a, b in cuts], pa.binary()),
        pa.array([docs[a:b].tobytes() for a, b in cuts], pa.binary()),
        pa.array([planes(starts[a:b]) for a, b in cuts], pa.binary()),
    ]
    return pa.RecordBatch.from_arrays(columns, names=["owner", "keys", "docs", "starts"])


def unpacked(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys, documents and starts of all packed rows."""
    join = lambda name, kind: np.concatenate([np.frombuffer(x.as_py(), dtype=kind) for x in table[name]])
    starts = [np.frombuffer(x.as_py(), dtype=np.uint8).reshape(4, -1).T.copy().view(np.uint32)[:, 0] for x in table["starts"]]
    return join("keys", np.uint64), join("docs", np.int64), np.concatenate(starts)


def repeated_starts(docs: DataFrame) -> DataFrame:
    """``(doc_id, starts)``: where windows start that a document of smaller id has too (32-bit numbers)."""
    owners = -(-(docs.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // OWNER_BYTES)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def flush() -> Iterator[pa.RecordBatch]:
            keys, ids, starts = (np.concatenate(x) for x in zip(*held, strict=True))
            held.clear()
            late, first = later_copies(keys, ids)
            # Owner numbers from 0 take windows to compare; a settled copy goes to its document's owner below 0.
            yield packed((keys[first] % np.uint64(owners)).astype(np.int64), keys[first], ids[first], starts[first])
            same = ~late & ~first  # in the first document once more: judged like the first
            yield packed((keys[same] % np.uint64(owners)).astype(np.int64), keys[same], ids[same], starts[same])
            yield packed(-1 - ids[late] % owners, None, ids[late], starts[late])

        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for low, _, words in pieces(batch.column("text")):
                keys, text = windows(words.hashes(), PASSAGE_WORDS), words.text_of
                whole = np.flatnonzero(text[: len(keys)] == text[PASSAGE_WORDS - 1 :]) if len(keys) else np.zeros(0, dtype=np.int64)
                held.append((keys[whole], ids[low + text[whole]], whole - words.first[text[whole]]))
                if sum(len(x[0]) for x in held) >= PACKED:
                    yield from flush()
        if held:
            yield from flush()

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, edges in whole_groups(batches, ["owner"]):
            for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
                group = table.slice(a, b - a)
                if group["owner"][0].as_py() < 0:
                    yield from group.combine_chunks().to_batches()
                    continue
                keys, ids, starts = unpacked(group)
                late, _ = later_copies(keys, ids)
                yield packed(-1 - ids[late] % owners, None, ids[late], starts[late])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, _ in whole_groups(batches, ["owner"]):
            _, ids, starts = unpacked(table)
            order = np.argsort(ids, kind="stable")
            ids, starts = ids[order], starts[order]
            first = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]])) if len(ids) else []
            ends = [*list(first)[1:], len(ids)]
            lists = pa.array([starts[a:b].tobytes() for a, b in zip(first, ends, strict=False)], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(ids[first] if len(ids) else ids), lists], names=["doc_id", "starts"])

    kind = "owner int, keys binary, docs binary, starts binary"
    by_owner = lambda rows: rows.repartition(min(owners, MOST_PARTITIONS), "owner").sortWithinPartitions("owner")
    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return by_owner(by_owner(rows.mapInArrow(send, kind)).mapInArrow(settle, kind)).mapInArrow(gather, "doc_id long, starts binary")


def without_repeats(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept)``: each text's words that no repeated passage covers, joined by one space.

    Passages are judged on the input, not on what is left of it.  Null and empty texts give
    an empty text; texts under 13 words and rows without ``doc_id`` keep all their words.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column("starts")
            for low, high, words in pieces(batch.column("text")):
                raw, total, removed, kept = words.data.tobytes(), np.diff(words.first), [], []
                for i in range(high - low):
                    a, b = int(words.first[i]), int(words.first[i + 1])
                    cover = np.zeros(b - a + PASSAGE_WORDS + 1, dtype=np.int64)
                    if found[low + i].is_valid:
                        starts = np.frombuffer(found[low + i].as_py(), dtype=np.uint32).astype(np.int64)
                        starts = np.unique(starts[starts <= b - a - PASSAGE_WORDS])
                        cover[starts] += 1
                        cover[starts + PASSAGE_WORDS] -= 1
                    stay = np.flatnonzero(np.cumsum(cover)[: b - a] == 0) + a
                    removed.append(b - a - len(stay))
                    kept.append(b" ".join([raw[s:e] for s, e in zip(words.start[stay].tolist(), words.end[stay].tolist(), strict=True)]))
                columns = {"n_words": pa.array(total), "n_removed": pa.array(removed, pa.int64()), "kept": pa.array(kept, pa.binary()).cast(pa.string())}
                yield with_columns(batch.slice(low, high - low).select(["doc_id"]), columns)

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    starts = stored(repeated_starts(docs), "repeated-windows")
    ids = starts.select("doc_id")
    if ids.limit(SENT_IDS + 1).count() <= SENT_IDS:  # only texts with repeats need to move
        some = docs.join(F.broadcast(ids), "doc_id", "left_semi").join(starts, "doc_id")
        none = docs.join(F.broadcast(ids), "doc_id", "left_anti").withColumn("starts", F.lit(None).cast("binary"))
        joined = some.unionByName(none)
    else:
        joined = docs.join(starts, "doc_id", "left")
    return joined.mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")


def passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from every document as repeated passages, and a digest of what is kept."""
    kept = without_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
