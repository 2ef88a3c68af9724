"""Align the tokens of two tokenizers over the same texts.

Both token sequences of a text cover the same bytes.  One pointer moves along each: the pair
under the pointers is linked, and whichever token ends first gives way to the next; where
both end together the text is cut, and the tokens since the last cut form a group.  All texts
of a batch move in lockstep, as one numpy state vector that finished texts leave.  A long
text is split at starts of words, where both tokenizers begin a token, so it takes no more
steps than others.

How telling a link is depends on the corpus: each pair of ids is counted by the documents
that hold it linked.  Tasks count their own documents block by block, so only a block's
distinct pairs are shuffled, never every link.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.byte_pairs import gather, tokenizer_file
from rivulet.llm.tables import stored
from rivulet.llm.word_ids import WordIds, byte_encoder, piece_encoder

# Characters aligned at a time, and pairs of one document each that a block of documents holds.
BATCH_CHARS = 1 << 20
BLOCK_PAIRS = 1 << 21
# Tokens of a text that move behind one pointer.
LANE_TOKENS = 256


def lockstep(a_end: np.ndarray, b_end: np.ndarray, a_first: np.ndarray, b_first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links between two token sequences over the same bytes: places in A and in B, in order.

    ``a_end`` and ``b_end`` are the byte offsets at which tokens end.  Lane ``i`` runs from
    ``a_first[i]`` and ``b_first[i]`` to the next lane's, and all lanes advance together.
    """
    a, b, stop = a_first[:-1].copy(), b_first[:-1].copy(), a_first[1:]
    at = a + b  # a lane has fewer links than tokens
    link_a = np.full(len(a_end) + len(b_end), -1, dtype=np.int64)
    link_b = np.empty_like(link_a)
    open_ = a < stop
    while True:
        if not open_.all():
            a, b, at, stop = a[open_], b[open_], at[open_], stop[open_]
        if not len(a):
            break
        link_a[at], link_b[at] = a, b
        here, there = a_end[a], b_end[b]
        a = a + (here <= there)
        b = b + (there <= here)
        at = at + 1
        open_ = a < stop
    linked = link_a >= 0
    return link_a[linked], link_b[linked]


class Aligner:
    """Two tokenizers, the bytes behind their ids, and the words they have met."""

    def __init__(self, byte_tokenizer: str, piece_model: bytes):
        encoders, self.names = zip(byte_encoder(byte_tokenizer), piece_encoder(piece_model), strict=True)
        self.words = WordIds(encoders)
        self.size = [np.array([len(n) for n in names]) for names in self.names]
        self.raw = [np.frombuffer(b"".join(names), dtype=np.uint8) for names in self.names]
        self.start = [np.concatenate([[0], np.cumsum(size)]) for size in self.size]
        # Each id in decimal, followed by each of the marks that can stand after it.
        shown = [f"{i}{mark}".encode() for i in range(max(map(len, self.names))) for mark in (",", "|", ";", "")]
        self.shown = np.frombuffer(b"".join(shown), dtype=np.uint8)
        self.shown_start = np.concatenate([[0], np.cumsum([len(s) for s in shown])])

    def tokens(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the words of all texts, and where each text's begin.

        Texts whose tokens under either tokenizer don't spell them out have no words.
        """
        raw = [b" " + t.encode() if t else b"" for t in texts]
        numbers, first = self.words.number(texts)
        sound = np.ones(len(texts), dtype=bool)
        for k in range(2):
            ids, at = self.words.ids(numbers, k)
            spelled, ends = gather(self.raw[k], self.start[k], ids)
            ends, whole = ends[at[first]].tolist(), spelled.tobytes()
            if whole != b"".join(raw):
                sound &= [whole[ends[i] : ends[i + 1]] == r for i, r in enumerate(raw)]
        if sound.all():
            return numbers, first
        size = np.diff(first)
        return numbers[np.repeat(sound, size)], np.concatenate([[0], np.cumsum(size * sound)])

    def align(self, texts: list[str | None]) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
        """Counts and the digest of each text, then each distinct pair of ids by text: text, pair, links."""
        numbers, first = self.tokens(texts)
        (a_ids, a_at), (b_ids, b_at) = (self.words.ids(numbers, k) for k in range(2))
        a_end, b_end = np.cumsum(self.size[0][a_ids]), np.cumsum(self.size[1][b_ids])
        begins = np.flatnonzero(np.diff(a_at[:-1] // LANE_TOKENS, prepend=-1))
        lanes = np.unique(np.concatenate([first, begins]))
        link_a, link_b = lockstep(a_end, b_end, a_at[lanes], b_at[lanes])
        a_text = np.repeat(np.arange(len(texts)), np.diff(a_at[first]))

        both = a_end[link_a] == b_end[link_b]  # a cut follows these links
        cut_a, cut_b = link_a[both], link_b[both]
        last = np.zeros(len(b_ids), dtype=bool)
        ends = b_at[first][1:]
        last[ends[ends > b_at[first][:-1]] - 1] = True
        group_a = np.searchsorted(cut_a, np.arange(len(a_ids)))
        group_b = np.searchsorted(cut_b, np.arange(len(b_ids)))
        # Groups follow one another, and within each the tokens of A come before those of B.
        line = np.empty(len(a_ids) + len(b_ids), dtype=np.int64)
        mark_a, mark_b = np.zeros(len(a_ids), dtype=np.int64), np.zeros(len(b_ids), dtype=np.int64)
        mark_a[cut_a], mark_b[cut_b], mark_b[last] = 1, 2, 3
        line[np.arange(len(a_ids)) + np.concatenate([[0], cut_b + 1])[group_a]] = 4 * a_ids.astype(np.int64) + mark_a
        line[np.arange(len(b_ids)) + cut_a[group_b] + 1] = 4 * b_ids.astype(np.int64) + mark_b
        shown, at = gather(self.shown, self.shown_start, line)
        shown, bounds = shown.tobytes(), at[a_at[first] + b_at[first]].tolist()
        digests = [hashlib.sha256(shown[s:e]).hexdigest() if e > s else "" for s, e in zip(bounds[:-1], bounds[1:], strict=True)]

        n = len(texts)
        counts = {
            "n_a": np.diff(a_at[first]),
            "n_b": np.diff(b_at[first]),
            "n_groups": np.bincount(a_text[cut_a], minlength=n),
            "n_links": np.bincount(a_text[link_a], minlength=n),
            "groups_sha256": np.array(digests, dtype=object),
        }
        pair = a_ids[link_a].astype(np.int64) << 32 | b_ids[link_b]
        order = np.lexsort((pair, a_text[link_a]))
        text, pair = a_text[link_a][order], pair[order]
        new = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (pair[1:] != pair[:-1])])) if len(pair) else np.zeros(0, np.int64)
        return counts, text[new], pair[new], np.diff(new, append=len(pair))


@lru_cache(maxsize=1)
def _aligner(byte_tokenizer: str, piece_model: bytes) -> Aligner:
    """The aligner of one Python worker, kept between its tasks."""
    return Aligner(byte_tokenizer, piece_model)


COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
BLOCKS = (
    "block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "places binary, links binary, pairs array<long>, documents array<long>"
)


def blocks(docs: DataFrame, byte_tokenizer: str, piece_model: bytes) -> DataFrame:
    """Aligned documents in blocks: a row for each document, and one for the distinct pairs of each block.

    ``places`` are a document's pairs as places in its block's sorted ``pairs``, and ``links``
    how often each is linked in it; ``documents`` are how many of the block hold each pair.
    """
    shared = docs.sparkSession.sparkContext.broadcast((byte_tokenizer, piece_model))  # fixed vocabularies, whatever the data

    def flush(block: int, held: list[tuple]) -> Iterator[pa.RecordBatch]:
        pairs, place = np.unique(np.concatenate([h[3] for h in held]), return_inverse=True)
        at = 0
        for ids, counts, text, pair, links in held:
            bounds = np.searchsorted(text, np.arange(len(ids) + 1)).tolist()
            here, links = place[at : at + len(pair)].astype(np.int32), links.astype(np.int32)
            at += len(pair)
            cuts = list(zip(bounds[:-1], bounds[1:], strict=True))
            yield pa.RecordBatch.from_pydict(
                {
                    "block": pa.array([block] * len(ids), pa.int64()),
                    "doc_id": ids,
                    **{c: pa.array(counts[c], pa.int64()) for c in COUNTS},
                    "groups_sha256": pa.array(counts["groups_sha256"], pa.string()),
                    "places": pa.array([here[s:e].tobytes() for s, e in cuts], pa.binary()),
                    "links": pa.array([links[s:e].tobytes() for s, e in cuts], pa.binary()),
                    "pairs": pa.nulls(len(ids), pa.list_(pa.int64())),
                    "documents": pa.nulls(len(ids), pa.list_(pa.int64())),
                }
            )
        empty = {f.name: pa.nulls(1, f.type) for f in pa.schema([("doc_id", pa.int64()), *[(c, pa.int64()) for c in COUNTS], ("groups_sha256", pa.string()), ("places", pa.binary()), ("links", pa.binary())])}
        found = {"pairs": pa.array([pairs]), "documents": pa.array([np.bincount(place, minlength=len(pairs))])}
        yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int64()), **empty, **found})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block, held = _aligner(*shared.value), TaskContext.get().partitionId() << 32, []
        for batch in batches:
            texts, row = batch.column("text"), 0
            while row < len(texts):
                some, chars, begin = [], 0, row
                while row < len(texts) and chars < BATCH_CHARS:
                    some.append(texts[row].as_py())
                    chars += len(some[-1] or "")
                    row += 1
                held.append((batch.column("doc_id")[begin:row], *aligner.align(some)))
                if sum(len(h[3]) for h in held) >= BLOCK_PAIRS:
                    yield from flush(block, held)
                    block, held = block + 1, []
        if held:
            yield from flush(block, held)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, BLOCKS)


def aligned(docs: DataFrame, byte_tokenizer: str, piece_model: bytes) -> DataFrame:
    """Align a byte-level tokenizer (A) and a ``sentencepiece`` model (B) over whole texts.

    Every text is taken with a space before it.  Per document: ``n_a`` and ``n_b`` tokens,
    ``n_groups`` between common ends, ``n_links`` between tokens that overlap; ``n_best`` links
    whose pair no other pair of the same A id outdoes in documents that hold it, and
    ``count_sum``, those documents summed over links; ``groups_sha256``, a digest of the groups
    written as ``a1,a2|b1;a3|b2,b3``.  A text that is null or empty, or that either tokenizer
    does not spell out byte for byte, has no tokens: zeros and an empty digest.  Each row is a
    document of its own, whatever its ``doc_id``; other columns are left out.
    """
    found = stored(blocks(docs, byte_tokenizer, piece_model), "aligned-blocks")
    held = found.where("pairs is not null").select("block", F.explode(F.arrays_zip("pairs", "documents")).alias("p"))
    held = held.select("block", F.col("p.pairs").alias("pair"), F.col("p.documents").alias("documents"))
    totals = stored(held.groupBy("pair").agg(F.sum("documents").alias("count")), "pair-counts")
    a_id = F.shiftright("pair", 32).alias("a_id")
    most = totals.groupBy(a_id).agg(F.max("count").alias("most"))
    judged = totals.select("pair", "count", a_id).join(most, "a_id").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))

    def score(documents: pa.Table, pairs: pa.Table) -> pa.Table:
        order = np.argsort(pairs["pair"].to_numpy())
        count, best = pairs["count"].to_numpy()[order], pairs["best"].to_numpy()[order]
        sums = []
        for places, links in zip(documents["places"].to_pylist(), documents["links"].to_pylist(), strict=True):
            place, times = np.frombuffer(places, dtype=np.int32), np.frombuffer(links, dtype=np.int32).astype(np.int64)
            sums.append((int(times[best[place]].sum()), int((times * count[place]).sum())))
        n_best, count_sum = zip(*sums, strict=True) if sums else ((), ())
        out = documents.select(["doc_id", *COUNTS])
        out = out.append_column("n_best", pa.array(n_best, pa.int64())).append_column("count_sum", pa.array(count_sum, pa.int64()))
        return out.append_column("groups_sha256", documents["groups_sha256"])

    documents = found.where("pairs is null").drop("pairs", "documents")
    counted = held.select(F.col("block").alias("of_block"), "pair").join(judged, "pair")
    kind = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    return documents.groupBy("block").cogroup(counted.groupBy("of_block")).applyInArrow(score, kind)


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Align a byte-level and a piece tokenizer over every document."""
    with open(tokenizer_file(name="byte_bpe_50k.json"), encoding="utf-8") as file:
        byte_tokenizer = file.read()
    with open(tokenizer_file(name="piece_bpe_32k.model"), "rb") as file:
        return aligned(spark.read.parquet(f"{folder}/documents.parquet"), byte_tokenizer, file.read())
