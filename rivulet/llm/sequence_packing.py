"""Pack tokenized documents into as few training sequences of a fixed length as possible.

Only the number of pieces of each length matters for the plan, so it is made from a
histogram with one count per length, however many documents there are.  Martello and Toth's
dominance rules first fix small sets of pieces: where one set is at least as good as every
other set that holds the same piece, some best packing contains it.  What is left is packed
best-fit, longest first.  Both treat all pieces of one length together.  Each document then
finds its place from its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from rivulet.llm.byte_pairs import tokenizer_file
from rivulet.llm.tables import stored
from rivulet.llm.word_ids import WordIds, word_encoder

SEQUENCE_TOKENS = 4096
END_ID = 1
# Characters encoded at a time.
PIECE_CHARS = 1 << 21
# Ranks of one length stay below this, so that (length, rank) fits one 64-bit key.
RANKS = 1 << 48


@dataclass
class Group:
    """``bins`` sequences that all hold the same pieces: ``times`` pieces of each length."""

    bins: int
    room: int
    held: list[tuple[int, int]]

    def filled(self, bins: int, length: int, times: int) -> Group:
        """The first ``bins`` of these sequences with further pieces in each."""
        return Group(bins, self.room - length * times, [*self.held, (length, times)])


def dominating(counts: np.ndarray, size: int) -> list[Group]:
    """Fix sets of up to three pieces that dominate all others; takes them out of ``counts``.

    ``counts[n]`` pieces have length ``n``.  For the longest piece ``j`` with ``room`` left
    beside it, a set is fixed if

    - nothing else fits: ``j`` alone;
    - a piece fills the room exactly, or no two others fit together: ``j`` and the longest that fits;
    - no three others fit, and every two that fit can be exchanged for the longest that fits
      and the longest that fits beside it: ``j`` and those two.

    Fixing one set can make another dominate, so lengths are gone through until none does.
    """
    fixed: list[Group] = []

    def longest(limit: int, *gone: int) -> int:
        """The greatest length up to ``limit`` of which a piece is left beside those in ``gone``; or 0."""
        for n in np.flatnonzero(counts[: max(limit, 0) + 1])[::-1][: len(gone) + 1]:
            if counts[n] > gone.count(n):
                return int(n)
        return 0

    def shortest(number: int, *gone: int) -> list[int]:
        """The lengths of the ``number`` shortest pieces left beside those in ``gone``, as far as there are any."""
        found: list[int] = []
        for n in np.flatnonzero(counts)[: number + len(gone)]:
            found += [int(n)] * int(min(number, counts[n] - gone.count(n)))
        return found[:number]

    def exchangeable(room: int, first: int, second: int, j: int) -> bool:
        """Whether no two pieces that are both longer than ``second`` fit, so ``first`` and ``second`` outdo any two."""
        longer = np.flatnonzero(counts[second + 1 : room + 1])[:3] + second + 1
        pair = [int(n) for n in longer for _ in range(int(min(2, counts[n] - (n == j))))][:2]
        return len(pair) < 2 or sum(pair) > room

    changed = True
    while changed:
        changed = False
        for j in np.flatnonzero(counts)[::-1].tolist():
            while counts[j]:
                room, few = size - j, shortest(3, j)
                first = longest(room, j)
                if not first:
                    chosen = [j]
                elif first == room or len(few) < 2 or few[0] + few[1] > room:
                    chosen = [j, first]
                elif len(few) < 3 or sum(few) > room:
                    second = longest(room - first, j, first)
                    if not second or not exchangeable(room, first, second, j):
                        break
                    chosen = [j, first, second]
                else:
                    break
                kinds = {n: chosen.count(n) for n in chosen}
                bins = int(min(counts[n] // k for n, k in kinds.items()))
                for n, k in kinds.items():
                    counts[n] -= bins * k
                fixed.append(Group(bins, size - sum(chosen), list(kinds.items())))
                changed = True
    return fixed


def best_fit(counts: np.ndarray, size: int) -> list[Group]:
    """Pack all pieces, longest first, each into the fullest sequence that has room for it."""
    open_groups: dict[int, list[Group]] = {}
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        while left:
            room = min((r for r in open_groups if r >= length), default=size)
            group = open_groups[room].pop() if room in open_groups else Group(left, size, [])
            if not open_groups.get(room, True):
                del open_groups[room]
            times = room // length  # the sequence stays the fullest while it has room
            full, rest = min(group.bins, left // times), 0
            placed = [group.filled(full, length, times)] if full else []
            left -= full * times
            if left and full < group.bins:
                placed.append(group.filled(1, length, left))
                left, rest = 0, 1
            if group.held and group.bins > full + rest:
                placed.append(Group(group.bins - full - rest, group.room, group.held))
            for g in placed:
                open_groups.setdefault(g.room, []).append(g)
    return [g for groups in open_groups.values() for g in groups]


@dataclass
class Plan:
    """For each run of ranks of one length: where those pieces go.

    A run begins at ``keys`` (length and first rank) and gives ``times`` pieces to each
    sequence from ``sequence`` on, the first of them at ``offset``.
    """

    keys: np.ndarray
    times: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of pieces by length and rank."""
        key = length * RANKS + rank
        run = np.searchsorted(self.keys, key, side="right") - 1
        nth = key - self.keys[run]
        return self.sequence[run] + nth // self.times[run], self.offset[run] + nth % self.times[run] * length


def plan(counts: np.ndarray, size: int = SEQUENCE_TOKENS) -> Plan:
    """Pack ``counts[n]`` pieces of each length ``n`` up to ``size``."""
    counts = counts.copy()
    groups = dominating(counts, size) + best_fit(counts, size)
    runs, sequence, taken = [], 0, np.zeros(len(counts), dtype=np.int64)
    for group in groups:
        offset = 0
        for length, times in group.held:
            runs.append((length * RANKS + taken[length], times, sequence, offset))
            taken[length] += group.bins * times
            offset += length * times
        sequence += group.bins
    return Plan(*np.array(sorted(runs), dtype=np.int64).reshape(-1, 4).T)


@lru_cache(maxsize=1)
def _word_ids(tokenizer_json: str) -> WordIds:
    """The table of known words, kept between the tasks of one Python worker."""
    return WordIds([word_encoder(tokenizer_json)])


def pieces(docs: DataFrame, tokenizer_json: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Tokenize whole texts, end each with ``end_id`` and cut those longer than ``size``.

    ``(doc_id, piece, start, length, ids_crc32, part, nth)``: ``nth`` numbers the pieces of one
    length within a partition ``part``.  A null or empty text is ``end_id`` alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)  # a fixed vocabulary, whatever the data

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, seen = _word_ids(shared.value), TaskContext.get().partitionId(), np.zeros(size + 1, dtype=np.int64)
        for batch in batches:
            texts, row = batch.column("text"), 0
            while row < len(texts):
                some, chars, begin = [], 0, row
                while row < len(texts) and chars < PIECE_CHARS:
                    some.append(texts[row].as_py())
                    chars += len(some[-1] or "")
                    row += 1
                numbers, first = words.number(some)
                ids, at = words.ids(numbers)
                ids, ends, out = ids.astype("<u4"), at[first].tolist(), []
                last = np.array([end_id], dtype="<u4").tobytes()
                for i, doc in enumerate(batch.column("doc_id")[begin:row].to_pylist()):
                    raw = ids[ends[i] : ends[i + 1]].tobytes() + last
                    for k, start in enumerate(range(0, len(raw) // 4, size)):
                        piece = raw[4 * start : 4 * (start + size)]
                        length = len(piece) // 4
                        out.append((doc, k, start, length, zlib.crc32(piece), part, int(seen[length])))
                        seen[length] += 1
                names = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"]
                kinds = [pa.int64(), pa.int32(), *[pa.int64()] * 3, pa.int32(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), kinds, strict=True)], names=names)

    kind = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, kind)


def packed(docs: DataFrame, tokenizer_json: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Pack all documents into sequences of at most ``size`` tokens.

    One row per piece of a document: ``doc_id``, ``piece`` (from 0), ``start`` (tokens of the
    document before it), ``length``, ``ids_crc32`` (of its ids as little-endian 32-bit
    numbers), ``sequence_id`` and ``offset`` (its place there).  A sequence has no gaps.  Only
    documents longer than ``size`` are cut.  Rows that share a ``doc_id``, or have none, are
    packed each on their own; columns other than ``doc_id`` and ``text`` are left out.
    """
    cut = stored(pieces(docs, tokenizer_json, size, end_id), "document-pieces")
    found = stored(cut.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n")), "piece-lengths")
    counts = np.zeros(size + 1, dtype=np.int64)
    for row in found.groupBy("length").agg(F.sum("n").alias("n")).collect():  # one row per length
        counts[row["length"]] = row["n"]
    shared = docs.sparkSession.sparkContext.broadcast(plan(counts, size))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            sequence, offset = shared.value.place(length, rank)
            columns = [*batch.columns[:-1], pa.array(sequence), pa.array(offset)]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    before = W.partitionBy("length").orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    firsts = found.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    ranked = cut.join(firsts, ["length", "part"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("first") + F.col("nth")).alias("rank")
    )
    kind = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return ranked.mapInArrow(place, kind)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack every document, tokenized with word ends, into sequences of 4,096 tokens."""
    with open(tokenizer_file(name="word_bpe_49k.json"), encoding="utf-8") as file:
        return packed(spark.read.parquet(f"{folder}/documents.parquet"), file.read())
