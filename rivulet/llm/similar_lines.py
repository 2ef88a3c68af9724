"""Line dedup: an exact set-similarity join of lines by their words.

A line's words are ordered from rare to common.  Two lines that are at least 80% alike then
share a word within their first few, at places that leave room for enough common words, and
have about the same length; what passes these filters is verified exactly.  Of lines that
are alike, the first stays: order is that of ``doc_id``, then of the line in its text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.components import Union, components
from rivulet.llm.near_duplicates import GROUP_BLOCK, in_blocks, shared_counts, whole_groups
from rivulet.llm.tables import perhaps_among, stored, with_ids
from rivulet.llm.words import Words, mix, pieces

# Shorter lines (in distinct words) are only 80% alike if their words are the same, which their keys tell.
LEAST_UNEQUAL = 4
# Words are counted in a table of this many places, so its size never grows with the corpus.
PLACES, SLICES = 1 << 20, 64
# A word's lines are compared in blocks of about this many.
WORD_BLOCK = 1 << 16


def needed(n: np.ndarray, m: np.ndarray | int = 0) -> np.ndarray:
    """Common words that lines of ``n`` and ``m`` distinct words need; with one length, those any match needs."""
    return -(-4 * (n + m) // 9) if np.any(m) else -(-4 * n // 5)


def word_counts(table: DataFrame) -> np.ndarray:
    """Occurrences of all words in a table of ``PLACES`` numbers, added up from the counts that ``lines`` left."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, raw in zip(batch.column("slice").to_pylist(), batch.column("counts"), strict=True):
                total[at] = total.get(at, 0) + np.frombuffer(raw.as_py(), dtype=np.int64)
        parts = [pa.array(total, pa.int32()), pa.array([x.tobytes() for x in total.values()], pa.binary())]
        yield pa.RecordBatch.from_arrays(parts, names=["slice", "counts"])

    counted = table.where("slice is not null").select("slice", "counts")
    out = np.zeros((SLICES, PLACES // SLICES), dtype=np.int64)
    for row in counted.repartition(SLICES, "slice").mapInArrow(add_up, "slice int, counts binary").collect():
        out[row["slice"]] = np.frombuffer(row["counts"], dtype=np.int64)
    return out.reshape(-1)


def rarity(counts: np.ndarray) -> np.ndarray:
    """Steps of an eighth of a power of two, in which words are ordered by count."""
    return np.minimum(8 * np.log2(counts + 1), 255).astype(np.uint8)


def line_sets(words: Words, hashes: np.ndarray, steps: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All lines with a word.

    Returns text and number of each line, and all lines' distinct words, rarest first, with
    the offsets of each line's words.  A word is its count's step and 56 bits of its hash;
    without ``steps`` all words count as equally rare.
    """
    breaks = np.flatnonzero(words.data == 10)
    start = np.unique(np.concatenate([words.first[:-1], np.searchsorted(words.start, breaks)]))  # first word of each line
    start = start[start < len(hashes)]
    if not len(start):
        return start, start, hashes[:0], np.zeros(1, dtype=np.int64)
    text = np.searchsorted(words.first, start, side="right") - 1
    number = np.searchsorted(breaks, words.start[start]) - np.searchsorted(breaks, words.bounds)[text]
    token = hashes >> np.uint64(8)
    if steps is not None:
        token |= steps[(hashes & np.uint64(PLACES - 1)).astype(np.int64)].astype(np.uint64) << np.uint64(56)
    # Short line numbers sort in one pass.
    line = np.repeat(np.arange(len(start), dtype=np.uint16 if len(start) < 1 << 16 else np.int64), np.diff(np.append(start, len(token))))
    order = np.argsort(token)
    token = token[order[np.argsort(line[order], kind="stable")]]
    fresh = np.ones(len(token), dtype=bool)
    fresh[1:] = (token[1:] != token[:-1]) | (line[1:] != line[:-1])
    size = np.add.reduceat(fresh, start, dtype=np.int64)
    return text, number, token[fresh], np.concatenate([[0], np.cumsum(size)])


def line_keys(token: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A key of each line's set of words, equal for equal sets, whatever the words' steps."""
    return mix(np.add.reduceat(mix(token & np.uint64((1 << 56) - 1)), offsets[:-1]) + np.diff(offsets).astype(np.uint64))


def lines(docs: DataFrame) -> DataFrame:
    """``(doc_id, line_no, line_key)`` of every line with a word.

    Each task adds ``SLICES`` rows of its own, which hold only ``slice`` and ``counts``: how often
    words occur, added up by hash into a table of ``PLACES`` numbers.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(PLACES, dtype=np.int64)
        for batch in batches:
            ids, found = batch.column("doc_id").to_numpy(), []
            for low, _, words in pieces(batch.column("text")):
                hashes = words.hashes()
                found.append(hashes & np.uint64(PLACES - 1))
                text, number, token, offsets = line_sets(words, hashes)
                if len(text):
                    rows = {"doc_id": ids[low + text], "line_no": number, "line_key": line_keys(token, offsets).view(np.int64)}
                    yield pa.RecordBatch.from_arrays([pa.array(rows[f.name], f.type) if f.name in rows else pa.nulls(len(text), f.type) for f in kinds], schema=kinds)
            if found:
                total += np.bincount(np.concatenate(found).astype(np.int64), minlength=PLACES)
        rows = {"slice": range(SLICES), "counts": [x.tobytes() for x in total.reshape(SLICES, -1)]}
        yield pa.RecordBatch.from_arrays([pa.array(rows[f.name], f.type) if f.name in rows else pa.nulls(SLICES, f.type) for f in kinds], schema=kinds)

    kinds = pa.schema({"doc_id": pa.int64(), "line_no": pa.int32(), "line_key": pa.int64(), "slice": pa.int32(), "counts": pa.binary()})
    return docs.mapInArrow(cut, "doc_id long, line_no int, line_key long, slice int, counts binary")


def word_maps(token: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Bit maps of each line's words in two columns, of 64 bits for up to 64 words and of 128 for more.

    A bit tells whether an odd number of words fall on it, so maps of long lines do not fill up.
    A map folds onto a short one by joining its columns, so lines of any lengths compare.
    """
    size = np.repeat(np.diff(offsets), np.diff(offsets))
    column = np.where(size <= 64, 0, (token >> np.uint64(6)) & np.uint64(1))
    bit = np.uint64(1) << (token & np.uint64(63))
    return np.stack([np.bitwise_xor.reduceat(np.where(column == k, bit, np.uint64(0)), offsets[:-1]) for k in range(2)], axis=1)


def map_difference(a: np.ndarray, b: np.ndarray, least_size: np.ndarray) -> np.ndarray:
    """Bits in which two maps differ, folded to the length that the shorter line has."""
    apart = a ^ b
    folded = np.bitwise_count(apart[:, 0] ^ apart[:, 1]).astype(np.int64)
    return np.where(least_size <= 64, folded, np.bitwise_count(apart).sum(axis=1, dtype=np.int64))


def meetings(word: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where lines with a common word meet: the index of each row to send and the key of its group.

    The lines of a frequent word are dealt into blocks, and a row goes to all block pairs of its
    block, so each two of the word's lines meet and no group grows with the corpus.
    """
    blocks = np.ceil(2.0 ** ((word >> np.uint64(56)).astype(float) / 8) / WORD_BLOCK).astype(np.int64)
    row = np.repeat(np.arange(len(word)), blocks)
    other = np.arange(len(row)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    own = (key % blocks.astype(np.uint64)).astype(np.int64)[row]
    pair = (np.minimum(own, other) << 32 | np.maximum(own, other)).astype(np.uint64)
    return row, np.where(blocks[row] > 1, mix(word[row] ^ mix(pair + np.uint64(1))), word[row])


def rare_words(docs: DataFrame, shared: Broadcast) -> DataFrame:
    """The first words of each line's order, with what the filters need; equal sets count once per batch.

    Lines that share such a word have a ``meeting`` in common.
    ``shape`` holds the line's number of distinct words (upper half) and the word's place.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: set[int] = set()
            for _, _, words in pieces(batch.column("text")):
                text, _, token, offsets = line_sets(words, words.hashes(), shared.value)
                if not len(text):
                    continue
                size, key = np.diff(offsets), line_keys(token, offsets)
                new = np.zeros(len(key), dtype=bool)
                new[np.unique(key, return_index=True)[1]] = True
                new &= size >= LEAST_UNEQUAL
                new &= np.fromiter((k not in seen for k in key.tolist()), dtype=bool, count=len(key))
                seen.update(key[new].tolist())
                place = np.arange(len(token)) - np.repeat(offsets[:-1], size)
                chosen = place < np.repeat(np.where(new, size - needed(size) + 1, 0), size)
                row = np.repeat(np.arange(len(size)), size)[chosen]
                shape = (size[row] << 32) | place[chosen]
                sent, meeting = meetings(token[chosen], key[row])
                row, shape = row[sent], shape[sent]
                columns = [meeting, key[row], shape.astype(np.uint64), *word_maps(token, offsets)[row].T]
                yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c).view(np.int64)) for c in columns], names=names)

    names = ["meeting", "line_key", "shape", "map0", "map1"]
    return docs.select("text").mapInArrow(cut, ", ".join(f"{n} long" for n in names))


def possible_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spanning links among lines that share a rare word and pass the length and position filters."""
    for table, edges in whole_groups(batches, ["meeting"]):
        shape, members = table["shape"].to_numpy(), np.diff(edges)
        order = np.lexsort((shape, np.repeat(np.arange(len(members)), members)))  # short lines first in each group
        node, shape = table["line_key"].to_numpy()[order], shape[order]
        size, place = shape >> 32, shape & 0xFFFFFFFF
        maps = np.stack([table[f"map{k}"].to_numpy().view(np.uint64)[order] for k in range(2)], axis=1)
        stop = np.repeat(edges[1:], members)
        groups, left = Union(len(node)), np.arange(len(node))
        for step in range(1, int(members.max())):
            left = left[left + step < stop[left]]
            left = left[size[left] * 5 >= size[left + step] * 4]  # all lines after a too long one are too long as well
            if not len(left):
                break
            a, b = left, left + step
            n, m = size[a], size[b]
            least = needed(n, m)
            fits = np.minimum(n - place[a], m - place[b]) >= least
            a, b, n, m, least = (x[fits] for x in (a, b, n, m, least))
            # Words that only one of the lines has set bits that differ: a bound on what they share.
            fits = (n + m - map_difference(maps[a], maps[b], n)) // 2 >= least
            groups.join(a[fits], b[fits])
        linked = np.flatnonzero(groups.root != np.arange(len(node)))
        yield pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[groups.root[linked]])], names=["a", "b"])


def repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines that are at least 80% like an earlier line of their group."""
    for table, edges in whole_groups(batches, ["component", "low", "high"]):
        node, doc, number = (table[c].to_numpy() for c in ("node", "doc_id", "line_no"))
        words, late = table["words"], np.zeros(len(node), dtype=bool)
        for start, stop in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
            sets = [np.frombuffer(words[i].as_py(), dtype=np.uint64) for i in range(start, stop)]
            size = np.array([len(x) for x in sets])
            alike = shared_counts(sets, size) * 9 >= 4 * (size[:, None] + size)
            rank = np.empty(stop - start, dtype=np.int64)
            rank[np.lexsort((number[start:stop], doc[start:stop]))] = np.arange(stop - start)
            late[start:stop] = (alike & (rank < rank[:, None])).any(axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(node[late])], names=["line_key"])


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``(doc_id, line_no)`` of every line that repeats an earlier one, equal or at least 80% alike.

    Lines count from 0.  Lines without words, null and empty texts and rows without
    ``doc_id`` have none.  Lines are judged against all earlier lines of the
    input, removed or not, so the result does not depend on the order of work.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    table = stored(lines(docs), "lines")
    shared = docs.sparkSession.sparkContext.broadcast(rarity(word_counts(table)))  # PLACES numbers
    table = table.where("slice is null").select("doc_id", "line_no", "line_key")
    words = rare_words(docs, shared).repartition("meeting").sortWithinPartitions("meeting")
    groups = components(words.mapInArrow(possible_links, "a long, b long"))

    firsts = table.groupBy("line_key").agg(F.min(F.struct("doc_id", "line_no")).alias("first"))
    firsts = stored(firsts.select("line_key", "first.*"), "first-lines")
    members = stored(groups.join(firsts.withColumnRenamed("line_key", "node"), "node"), "line-groups")

    def to_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = batch.column("numbers")
            wanted = (pc.list_parent_indices(numbers).to_numpy().astype(np.int64) << 32) | pc.list_flatten(numbers).to_numpy()
            for low, _, words in pieces(batch.column("text")):
                text, number, token, offsets = line_sets(words, words.hashes(), shared.value)
                chosen = np.flatnonzero(np.isin((low + text) << 32 | number, wanted))
                if len(chosen):
                    keys = line_keys(token, offsets)[chosen].view(np.int64)
                    sets = [token[offsets[i] : offsets[i + 1]].tobytes() for i in chosen.tolist()]
                    yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(sets, pa.binary())], names=["node", "words"])

    places = members.groupBy("doc_id").agg(F.collect_list("line_no").alias("numbers"))
    sets = with_ids(docs, stored(places, "line-places")).mapInArrow(to_sets, "node long, words binary").dropDuplicates(["node"])
    blocks = in_blocks(members, "component", GROUP_BLOCK).join(sets, "node")
    blocks = blocks.repartition("component", "low", "high").sortWithinPartitions("component", "low", "high")
    late = blocks.mapInArrow(repeats, "line_key long").distinct().withColumn("late", F.lit(True))
    judged = firsts.withColumnsRenamed({"doc_id": "first_doc", "line_no": "first_line"}).join(late, "line_key", "left")
    all_lines = table.select("doc_id", "line_no", "line_key").join(judged, "line_key")
    again = (F.col("doc_id") != F.col("first_doc")) | (F.col("line_no") != F.col("first_line"))
    return all_lines.where(again | F.col("late").isNotNull()).select("doc_id", "line_no").distinct()


def deduplicated(docs: DataFrame) -> DataFrame:
    """The documents without repeated lines; documents that consisted of nothing else are dropped.

    Columns stay as they are; where a line goes and the table has ``n_chars``, it is counted anew.
    """
    gone = repeated_lines(docs).groupBy(F.col("doc_id").alias("gone_id")).agg(F.collect_set("line_no").alias("gone_lines"))
    gone = stored(gone, "repeated-lines")
    whole = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"))  # no name can clash
    told = perhaps_among(whole, F.col("doc.doc_id"), gone.select("gone_id"), "moves")
    joined = told.where("moves").join(gone, F.col("doc.doc_id") == F.col("gone_id"), "left")
    joined = joined.unionByName(told.where("not moves"), allowMissingColumns=True)
    cut, text = F.col("gone_id").isNotNull(), F.col("doc")["text"]
    kept = F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains("gone_lines", i))
    out = joined.withColumn("left_text", F.when(cut, F.array_join(kept, "\n")).otherwise(text))
    out = out.where(~cut | F.col("left_text").rlike(r"[^ \t-\r]"))
    changed = {"text": F.col("left_text"), "n_chars": F.when(cut, F.length("left_text").cast("long")).otherwise(F.col("doc")["n_chars"])}
    return out.select(*(changed[c].alias(c) if c in changed else F.col("doc")[c].alias(c) for c in docs.columns))


def line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: which of its lines repeat an earlier line of the corpus."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    gone = repeated_lines(docs).groupBy("doc_id").agg(F.sort_array(F.collect_list("line_no")).alias("repeated_lines"))
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    none = F.array().cast("array<int>")
    return ids.join(gone, "doc_id", "left").select(
        "doc_id",
        F.coalesce(F.size("repeated_lines"), F.lit(0)).cast("long").alias("n_repeated"),
        F.coalesce("repeated_lines", none).alias("repeated_lines"),
    )
