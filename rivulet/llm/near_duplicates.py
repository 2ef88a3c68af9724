"""N-gram Jaccard join: documents whose sets of five-word shingles are at least 80% alike.

Texts with the same shingle set count as copies and are handled as one.  MinHash bands
bring candidates together; their MinHash values are compared a few at a time, and a pair is
dropped as soon as the posterior probability that it reaches the threshold falls below a
tolerance.  What is left is grouped, and every pair within a group is verified exactly.
Crowded bands and groups are cut into blocks that many tasks share, and only counts and
spanning links leave a task, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.components import Union, components
from rivulet.llm.tables import stored, with_ids, without_ids
from rivulet.llm.words import mix, pieces, windows

SHINGLE_WORDS = 5
# Similarity from which documents are linked, as a fraction.
ALIKE = (4, 5)
# 25 bands of 5 values: a pair at the threshold shares no band once in 20,000 times.
BANDS, BAND_VALUES, VALUES = 25, 5, 128
# Values compared at a time, and the posterior probability below which a pair is dropped.
STEP, TOLERANCE = 16, 1e-5
# Rows of a crowded band or group that one task compares with as many others.
BAND_BLOCK, GROUP_BLOCK = 4096, 512
_FACTORS = np.random.RandomState(11).randint(0, 2**31, VALUES).astype(np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = np.random.RandomState(12).randint(0, 2**32, VALUES, dtype=np.uint64).astype(np.uint32)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; fewer than five words make one shingle."""
    for _, _, words in pieces(texts):
        hashes = words.hashes()
        grams = windows(hashes, SHINGLE_WORDS)
        for low, high in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
            if high - low >= SHINGLE_WORDS:
                yield np.unique(grams[low : high - SHINGLE_WORDS + 1])
            else:
                yield windows(hashes[low:high], high - low) if high > low else grams[:0]


def min_hash(shingles: np.ndarray) -> np.ndarray:
    """``VALUES`` MinHash values of a shingle set."""
    keys = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(VALUES, 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(keys), 512):
        np.minimum(least, (keys[at : at + 512, None] * _FACTORS + _OFFSETS).min(axis=0), out=least)
    return least


def least_matches() -> dict[int, int]:
    """Fewest equal values among the first n that leave a pair some hope (uniform prior)."""
    t = ALIKE[0] / ALIKE[1]
    out = {}
    for n in range(STEP, VALUES + 1, STEP):
        # P(similarity >= t | m of n equal) is a binomial tail, as the posterior is a beta distribution.
        tail = np.cumsum([comb(n + 1, k) * t**k * (1 - t) ** (n + 1 - k) for k in range(n + 1)])
        out[n] = int(np.searchsorted(tail, TOLERANCE))
    return out


def signatures(docs: DataFrame) -> DataFrame:
    """Per document with words: its set's key (equal for equal sets), band keys and the lowest byte of each MinHash value.

    Least values over many shingles are small, so their upper bytes would be alike in all long texts.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys, bands, bytes_ = [], [], [], []
            for doc, shingles in zip(batch.column("doc_id").to_pylist(), shingle_sets(batch.column("text")), strict=True):
                if not len(shingles):
                    continue
                values = min_hash(shingles)
                rows = values[: BANDS * BAND_VALUES].reshape(BANDS, BAND_VALUES).astype(np.uint64)
                key = np.arange(BANDS, dtype=np.uint64)
                for k in range(BAND_VALUES):
                    key = mix(key * np.uint64(0x9E3779B97F4A7C15) + rows[:, k])
                ids.append(doc)
                keys.append(np.array([shingles.sum(), mix(shingles).sum()], dtype=np.uint64).tobytes())
                bands.append(key.view(np.int64))
                bytes_.append((values & np.uint32(0xFF)).astype(np.uint8).tobytes())
            flat = np.concatenate(bands) if bands else np.zeros(0, dtype=np.int64)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(ids) + 1) * BANDS, pa.int32()), pa.array(flat))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(keys, pa.binary()), lists, pa.array(bytes_, pa.binary())],
                names=["doc_id", "set_key", "bands", "signature"],
            )

    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(sign, "doc_id long, set_key binary, bands array<long>, signature binary")


def in_blocks(rows: DataFrame, key: str, block: int) -> DataFrame:
    """Keep keys that several rows share, and copy each row to all block pairs of its key.

    Adds ``part`` (the row's block), ``low`` and ``high``: each pair of rows with one key
    meets in one ``(key, low, high)``, which holds about ``2 * block`` rows at most.
    """
    sizes = rows.groupBy(key).count().where("count > 1").select(key, F.ceil(F.col("count") / block).cast("int").alias("parts"))
    spread = rows.join(sizes, key).withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    pairs = spread.select("*", other)
    return pairs.select("*", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")).drop("other", "parts")


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup sorted batches so that no group is cut; also where each group starts, with the end."""
    left = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        left = table if left is None else pa.concat_tables([left, table])
        edges = _edges(left, keys)
        if len(edges) > 2:
            yield left.slice(0, edges[-2]).combine_chunks(), edges[:-1]
            left = left.slice(edges[-2])
    if left is not None and left.num_rows:
        yield left.combine_chunks(), _edges(left, keys)


def _edges(table: pa.Table, keys: list[str]) -> np.ndarray:
    change = np.zeros(max(table.num_rows - 1, 0), dtype=bool)
    for key in keys:
        column = table[key].to_numpy()
        change |= column[1:] != column[:-1]
    return np.concatenate([[0], np.flatnonzero(change) + 1, [table.num_rows]]).astype(int)


def likely_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spanning links among rows of one band that may reach the threshold, by Bayesian pruning."""
    needed = least_matches()
    for table, edges in whole_groups(batches, ["band", "low", "high"]):
        values = np.frombuffer(b"".join(table["signature"].to_pylist()), dtype=np.uint8).reshape(-1, VALUES)
        nodes = table["node"].to_numpy()
        stop = np.repeat(edges[1:], np.diff(edges))  # end of each row's group
        groups, left = Union(len(nodes)), np.arange(len(nodes))
        for step in range(1, int(np.diff(edges).max())):
            left = left[left + step < stop[left]]
            pair, equal = left[groups.root[left] != groups.root[left + step]], 0
            for n, fewest in needed.items():
                equal = equal + (values[pair, n - STEP : n] == values[pair + step, n - STEP : n]).sum(axis=1)
                hope = equal >= fewest
                pair, equal = pair[hope], equal[hope]
            groups.join(pair, pair + step)
        linked = np.flatnonzero(groups.root != np.arange(len(nodes)))
        yield pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(nodes[groups.root[linked]])], names=["a", "b"])


def verified_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Exact links within each block pair: per row the documents linked to it, and a spanning link."""
    for table, edges in whole_groups(batches, ["component", "low", "high"]):
        nodes, copies, part = (table[c].to_numpy() for c in ("node", "copies", "part"))
        low, high = table["low"].to_numpy(), table["high"].to_numpy()
        sets = table["shingles"]
        links, groups = np.zeros(len(nodes), dtype=np.int64), Union(len(nodes))
        for start, stop in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
            raw = [np.frombuffer(sets[i].as_py(), dtype=np.uint64) for i in range(start, stop)]
            size = np.array([len(x) for x in raw])
            common = shared_counts(raw, size)
            alike = common * (ALIKE[0] + ALIKE[1]) >= ALIKE[0] * (size[:, None] + size)
            np.fill_diagonal(alike, False)
            if low[start] != high[start]:  # pairs within one block are counted where low == high
                alike &= part[start:stop, None] != part[start:stop]
            links[start:stop] = alike @ copies[start:stop]
            a, b = np.nonzero(np.triu(alike))
            groups.join(a + start, b + start)
        yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(links), pa.array(nodes[groups.root])], names=["node", "links", "head"])


def shared_counts(sets: list[np.ndarray], size: np.ndarray) -> np.ndarray:
    """How many members each two sets share."""
    number = np.unique(np.concatenate(sets), return_inverse=True)[1]
    often = np.bincount(number) > 1
    column = np.cumsum(often) - 1
    row = np.repeat(np.arange(len(sets)), size)
    keep = often[number]
    row, number = row[keep], column[number[keep]]
    order = np.argsort(number, kind="stable")
    row, number = row[order], number[order]
    common, width = np.zeros((len(sets), len(sets)), dtype=np.float32), 4096
    for first in range(0, int(often.sum()), width):
        a, b = np.searchsorted(number, [first, first + width])
        has = np.zeros((len(sets), width), dtype=np.float32)
        has[row[a:b], number[a:b] - first] = 1
        common += has @ has.T
    return common.astype(np.int64)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``(doc_id, class_id, n_links)`` for each distinct non-null ``doc_id`` of a table with ``doc_id`` and ``text``.

    ``n_links`` counts the other documents at least 80% alike, copies included; ``class_id``
    is the least id among the documents joined by such links.  Texts without words (null,
    empty, white space) have no links and form classes of their own.
    """
    spark = docs.sparkSession
    signed = stored(signatures(docs), "signatures").dropDuplicates(["doc_id"])
    sets = signed.groupBy("set_key").agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"))
    sets = stored(sets, "shingle-sets")
    unique = signed.join(sets.select(F.col("node").alias("doc_id"), "copies"), "doc_id")

    entries = unique.select(F.col("doc_id").alias("node"), F.explode("bands").alias("band"))
    crowded = in_blocks(entries, "band", BAND_BLOCK)
    met = crowded.join(unique.select(F.col("doc_id").alias("node"), "signature"), "node")
    met = met.repartition("band", "low", "high").sortWithinPartitions("band", "low", "high")
    groups = components(met.mapInArrow(likely_links, "a long, b long"))

    def to_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, batch.num_rows, 500):
                part = batch.slice(row, 500)
                found = pa.array([x.tobytes() for x in shingle_sets(part.column("text"))], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("node"), found], names=["node", "shingles"])

    texts = with_ids(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), groups.select(F.col("node").alias("doc_id")))
    shingles = texts.withColumnRenamed("doc_id", "node").mapInArrow(to_sets, "node long, shingles binary").dropDuplicates(["node"])
    members = groups.join(sets.select("node", "copies"), "node")
    blocks = in_blocks(members, "component", GROUP_BLOCK).join(shingles, "node")
    blocks = blocks.repartition("component", "low", "high").sortWithinPartitions("component", "low", "high")
    exact = stored(blocks.mapInArrow(verified_links, "node long, links long, head long"), "verified-links")

    classes = components(exact.select(F.col("node").alias("a"), F.col("head").alias("b")))
    links = exact.groupBy("node").agg(F.sum("links").alias("links")).join(classes, "node", "left")
    classed = sets.join(links, "node", "left").select(
        "set_key",
        F.coalesce("component", "node").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    with_words = signed.select("doc_id", "set_key").join(classed, "set_key").select("doc_id", "class_id", "n_links")
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id")).where("doc_id is not null").distinct()
    return ids.join(with_words, "doc_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links")
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class and number of links of every document."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))


def keep_one_per_class(docs: DataFrame) -> DataFrame:
    """Drop every document but the one of least id in its near-duplicate class; columns stay as they are."""
    spare = near_duplicates(docs).where("doc_id <> class_id").select(F.col("doc_id").alias("spare_id"))
    return without_ids(docs, stored(spare, "spare-copies"))
