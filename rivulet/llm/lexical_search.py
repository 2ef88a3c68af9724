"""Ranked lexical search: the best documents for each item of a query set, scored exactly.

A document's impact vector holds, for each query term it has, a whole number that grows with
the term's frequency and shrinks with the document's length.  A score is the inner product of
that vector with the item's term weights.  Vectors are stored in order of their Euclidean
length and read in buckets:

- by Cauchy and Schwarz no document of a bucket scores more than the product of the item's
  length and the bucket's greatest, so most buckets are skipped for most items;
- inside a bucket, an item's heaviest coordinates are added up and the others bounded by
  the length that is left, which leaves few documents;
- those are scored again in whole numbers.

The longest vectors come first.  The scores they reach are floors for all the others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from rivulet.llm.tables import stored
from rivulet.llm.words import pieces

TOP = 20
# Characters of query items that are searched in one pass over the documents.
PASS_CHARS = 1 << 22
# Documents compared with an item at a time, and the share of documents that set the first floors.
BUCKET = 4096
LONGEST = 0.02
# Computed bounds are raised by this share, so that rounding never drops a document.
SLACK = 1 + 1e-9


def _folded_bytes() -> np.ndarray:
    """Each byte as terms have it: ASCII letters in lower case, other ASCII but digits as a space."""
    table = np.arange(256, dtype=np.uint8)
    table[:128] = [ord(chr(b).lower()) if chr(b).isalnum() else 0x20 for b in range(128)]
    return table


FOLDED = _folded_bytes()


def folded(texts: pa.Array) -> pa.Array:
    """Texts in which runs of anything but spaces are the terms; null becomes empty."""
    texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    if data is None or not data.size:
        return texts
    data = pa.py_buffer(FOLDED[np.frombuffer(data, dtype=np.uint8)])
    return pa.Array.from_buffers(texts.type, len(texts), [None, offsets, data], offset=texts.offset)


@dataclass
class Items:
    """The query items of one pass: their terms as places in a sorted vocabulary of term hashes."""

    ids: np.ndarray
    vocabulary: np.ndarray
    terms: list[np.ndarray]
    times: list[np.ndarray]

    @classmethod
    def of(cls, table: pa.Table) -> Items:
        hashes = [np.zeros(0, dtype=np.uint64)] * len(table)
        if len(table):
            for low, high, words in pieces(folded(pa.concat_arrays(table["text"].chunks))):
                for i in range(low, high):
                    hashes[i] = words.hashes()[words.first[i - low] : words.first[i - low + 1]]
        vocabulary = np.unique(np.concatenate([*hashes, np.zeros(0, dtype=np.uint64)]))
        found = [np.unique(np.searchsorted(vocabulary, h), return_counts=True) for h in hashes]
        return cls(table["item_id"].to_numpy(), vocabulary, [t for t, _ in found], [n for _, n in found])


def frequencies(docs: DataFrame, items: Items) -> DataFrame:
    """``(doc_id, n, terms, tf)``: a document's number of terms, and how often it has each query term."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(items.vocabulary)  # at most PASS_CHARS of items

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        for batch in batches:
            for low, high, words in pieces(folded(batch.column("text"))):
                place = np.minimum(np.searchsorted(known, words.hashes()), len(known) - 1)
                mine = np.flatnonzero(known[place] == words.hashes())
                key, tf = np.unique(words.text_of[mine] * len(known) + place[mine], return_counts=True)
                ends = pa.array(np.searchsorted(key, np.arange(high - low + 1) * len(known)), pa.int32())
                lists = [pa.ListArray.from_arrays(ends, pa.array(v, pa.int32())) for v in (key % len(known), tf)]
                columns = [batch.column("doc_id")[low:high], pa.array(np.diff(words.first), pa.int64()), *lists]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n", "terms", "tf"])

    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(count, "doc_id long, n long, terms array<int>, tf array<int>").where("n > 0")


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Values of a list column, one list after the other, and where each begins."""
    return column.flatten().to_numpy(), np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy())])


def impacts(found: DataFrame, weights: np.ndarray, n_docs: int, n_terms: int) -> DataFrame:
    """``(doc_id, length, terms, impacts)`` in order of length, the longest first; documents without impact left out.

    A query's and a document's vector each take the square root of a term's weight, so a
    term counts in a length as much as it can count in a score.
    """

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, start = flat(batch.column("terms"))
            tf = flat(batch.column("tf"))[0].astype(np.int64)
            m = 75 + 25 * batch.column("n").to_numpy() * n_docs // n_terms
            impact = 1_000_000_000 * tf // (1000 * tf + 12 * np.repeat(m, np.diff(start)))
            square = np.add.reduceat(weights[terms] * impact.astype(np.float64) ** 2, start[:-1]) if len(start) > 1 else []
            lists = pa.ListArray.from_arrays(pa.array(start, pa.int32()), pa.array(impact, pa.int32()))
            columns = [batch.column("doc_id"), pa.array(np.sqrt(square), pa.float64()), batch.column("terms"), lists]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "length", "terms", "impacts"])

    rows = found.where(F.size("terms") > 0).mapInArrow(weigh, "doc_id long, length double, terms array<int>, impacts array<int>")
    # Equal lengths are dealt by doc_id, so many copies of one document don't land in one task.
    return rows.where("length > 0").repartitionByRange(F.desc("length"), "doc_id").sortWithinPartitions(F.desc("length"))


class Best:
    """The best documents so far of each item, and the score a further document must reach."""

    def __init__(self, items: Items, weights: np.ndarray, top: int, floors: np.ndarray):
        self.items, self.top, self.floors = items, top, floors.copy()
        self.length = np.array([math.sqrt((weights[t] * n.astype(np.float64) ** 2).sum()) for t, n in zip(items.terms, items.times, strict=True)])
        self.scores = [np.zeros(0, dtype=np.int64)] * len(items.ids)
        self.docs = [np.zeros(0, dtype=np.int64)] * len(items.ids)
        self.weights = weights
        # The coordinates that carry the upper half of an item's squared length are added up first.
        self.focus, self.rest = [], []
        for t, n in zip(items.terms, items.times, strict=True):
            share = weights[t] * n.astype(np.float64) ** 2
            order = np.argsort(-share, kind="stable")
            heavy = order[: int(np.searchsorted(np.cumsum(share[order]), share.sum() / 2)) + 1]
            self.focus.append(heavy)
            self.rest.append(math.sqrt(max(share.sum() - share[heavy].sum(), 0.0)))

    def offer(self, bucket: pa.RecordBatch) -> None:
        """Take in a bucket of impact vectors."""
        ids, length = bucket.column("doc_id").to_numpy(), bucket.column("length").to_numpy()
        open_items = np.flatnonzero(self.length * length.max() * SLACK >= self.floors)
        if not len(open_items):
            return
        terms, start = flat(bucket.column("terms"))
        impact = flat(bucket.column("impacts"))[0].astype(np.int64)
        row = np.repeat(np.arange(len(ids)), np.diff(start))
        by_term = np.argsort(terms, kind="stable")
        bounds = np.searchsorted(terms[by_term], np.arange(len(self.weights) + 1))
        for q in open_items.tolist():
            part, square = np.zeros(len(ids)), np.zeros(len(ids))
            for k in self.focus[q].tolist():
                t = self.items.terms[q][k]
                at = by_term[bounds[t] : bounds[t + 1]]
                value = self.weights[t] * impact[at]
                part[row[at]] += value * self.items.times[q][k]
                square[row[at]] += value * impact[at]
            bound = part + self.rest[q] * np.sqrt(np.maximum(length**2 * SLACK - square, 0.0))
            near = np.flatnonzero(bound * SLACK >= self.floors[q])
            if len(near):
                self._rescore(q, ids, near, terms, impact, start)

    def _rescore(self, q: int, ids: np.ndarray, near: np.ndarray, terms: np.ndarray, impact: np.ndarray, start: np.ndarray) -> None:
        """Score some rows of a bucket in whole numbers and keep the best."""
        weight = np.zeros(len(self.weights), dtype=np.int64)
        weight[self.items.terms[q]] = self.weights[self.items.terms[q]].astype(np.int64) * self.items.times[q]
        size = start[near + 1] - start[near]
        begin = np.concatenate([[0], np.cumsum(size)[:-1]])
        at = np.repeat(start[near] - begin, size) + np.arange(size.sum())
        score = np.add.reduceat(weight[terms[at]] * impact[at], begin)
        good = score >= self.floors[q]
        scores, docs = np.concatenate([self.scores[q], score[good]]), np.concatenate([self.docs[q], ids[near[good]]])
        order = np.lexsort((docs, -scores))[: self.top]
        self.scores[q], self.docs[q] = scores[order], docs[order]
        if len(order) == self.top:
            self.floors[q] = max(self.floors[q], int(scores[order[-1]]))


def best_of(vectors: DataFrame, items: Items, weights: np.ndarray, top: int, floors: np.ndarray) -> DataFrame:
    """``(item, doc_id, score)``: each task's best documents for each item (by its number)."""
    shared = vectors.sparkSession.sparkContext.broadcast((items, weights, floors))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        some, values, least = shared.value
        best = Best(some, values, top, least)
        for batch in batches:
            for low in range(0, batch.num_rows, BUCKET):
                best.offer(batch.slice(low, BUCKET))
        item = np.repeat(np.arange(len(some.ids)), [len(s) for s in best.scores])
        columns = [item, np.concatenate([*best.docs, []]).astype(np.int64), np.concatenate([*best.scores, []]).astype(np.int64)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["item", "doc_id", "score"])

    return vectors.mapInArrow(search, "item long, doc_id long, score long")


def searched(docs: DataFrame, items: Items, top: int) -> DataFrame:
    """``(item_id, rank, doc_id, score)`` for the items of one pass."""
    spark = docs.sparkSession
    found = stored(frequencies(docs, items), "term-frequencies")
    n_docs, n_terms = found.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(items.vocabulary), dtype=np.int64)
    for row in found.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row a query term
        holding[row["term"]] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holding.tolist()], dtype=np.float64)
    vectors = stored(impacts(found, weights, n_docs, n_terms), "impact-vectors")

    floors = np.ones(len(items.ids), dtype=np.int64)
    cut = (vectors.approxQuantile("length", [1 - LONGEST], LONGEST / 4) or [0.0])[0]
    first = stored(best_of(vectors.where(F.col("length") >= cut), items, weights, top, floors), "longest-vectors")
    place = F.row_number().over(W.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    for row in first.withColumn("rank", place).where(F.col("rank") == top).collect():  # one row an item
        floors[row["item"]] = row["score"]
    reach = Best(items, weights, top, floors).length
    needed = min((f / r for f, r in zip(floors.tolist(), reach.tolist(), strict=True) if r), default=math.inf)
    rest = vectors.where((F.col("length") < cut) & (F.col("length") * SLACK >= needed))
    ranked = first.unionByName(best_of(rest, items, weights, top, floors)).withColumn("rank", place).where(F.col("rank") <= top)
    names = spark.createDataFrame(pa.table({"item": pa.array(range(len(items.ids)), pa.int64()), "item_id": pa.array(items.ids)}))
    return ranked.join(names, "item").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """Rank all documents for each item: ``item_id, rank, doc_id, score``.

    Terms are runs of ASCII letters, digits and other characters beyond ASCII, with A to Z in
    lower case.  A term found in ``df`` of ``N`` documents with terms weighs
    ``floor(1000 * ln((2N + 2) / (2df + 1)))``.  ``tf`` occurrences in a document with ``n`` of
    all ``L`` terms have the impact ``10**9 * tf div (1000 * tf + 12 * m)``, where
    ``m = 75 + 25 * n * N div L``.  A score sums weight times impact over the item's terms,
    repeats included.  Each item gets its ``top`` documents that score above 0, equal scores by
    ``doc_id``.

    Null and empty texts have no terms; rows without an id are left out.  Each row of ``docs``
    is a document of its own; of items with one id the least text counts.  Other columns are
    left out.  Items are searched in passes of ``PASS_CHARS`` characters.
    """
    asked = items.where("item_id is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
    asked = asked.groupBy("item_id").agg(F.min("text").alias("text"))
    passes = max(1, -(-(asked.agg(F.sum(F.length("text"))).first()[0] or 0) // PASS_CHARS))
    results = []
    for k in range(passes):
        some = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k)
        held = Items.of(some.toArrow())  # a bounded share of the items
        if len(held.vocabulary):
            results.append(searched(docs, held, top))
    empty = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, results) if results else empty


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents closest in words to each benchmark item."""
    read = lambda name: spark.read.parquet(f"{folder}/{name}.parquet")
    return search(read("documents"), read("benchmark"))
