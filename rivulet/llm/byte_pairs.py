"""Byte-pair encoding and decoding of text columns with a public tokenizer's vocabulary.

Merging keeps a segment tree over the ranks of adjacent symbol pairs.  Its root is the
leftmost pair of the lowest rank; applying that merge changes three leaves, so each merge
costs a logarithmic number of updates.  Trees of many words are held in one numpy array and
advance together.  Words already merged are kept in a bounded table per Python worker.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.llm.tables import with_columns

SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
# A space after other white space: only such runs make the split at a space depend on what is around it.
SPACE_RUN = re.compile(r"\s ")
# Characters encoded at a time, and merged words kept, in one Python worker.
PIECE_CHARS = 1 << 20
KEPT_WORDS = 400_000
# Symbols whose trees are merged together.
BATCH_SYMBOLS = 1 << 16
_NONE = np.int64(1) << 60


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class BytePairs:
    """Vocabulary, merge ranks and special tokens of a byte-level tokenizer file."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in merges]
        letters = byte_letters()
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.size = max([*vocab.values(), *self.special.values()]) + 1
        self.pieces = [b""] * self.size
        for token, i in vocab.items():
            self.pieces[i] = bytes(letters[c] for c in token)
        for token, i in self.special.items():
            self.pieces[i] = token.encode()
        self.byte_ids = np.full(256, -1, dtype=np.int64)
        for letter, b in letters.items():
            self.byte_ids[b] = vocab[letter]
        pair = np.array([vocab[a] * self.size + vocab[b] for a, b in merges], dtype=np.int64)
        order = np.argsort(pair)
        self.pair_keys, self.pair_ranks = pair[order], order
        self.merged = np.array([vocab[a + b] for a, b in merges], dtype=np.int64)
        self.piece_start = np.concatenate([[0], np.cumsum([len(p) for p in self.pieces])])
        self.piece_bytes = np.frombuffer(b"".join(self.pieces), dtype=np.uint8)
        names = sorted(self.special, key=len, reverse=True)
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None
        self._forget()

    @classmethod
    def load(cls, path: str) -> BytePairs:
        with open(path, encoding="utf-8") as file:
            return cls(file.read())

    def _forget(self) -> None:
        """Start an empty table of merged words."""
        self.known: dict[object, int] = {}
        self.starts = np.zeros(1, dtype=np.int64)
        self.flat = np.zeros(0, dtype=np.int32)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each symbol pair, or -1 where the pair never merges."""
        key = np.where((left < 0) | (right < 0), -1, left * self.size + right)
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == key, self.pair_ranks[at], -1)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, one after the other, and how many each word has."""
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        n, width = len(words), 1 << int(max(lengths.max(), 2) - 1).bit_length()
        # Symbols in their first byte's place; column ``width`` stands for "no neighbour".
        symbol = np.full((n, width + 1), -1, dtype=np.int64)
        inside = np.arange(width) < lengths[:, None]
        symbol[:, :width][inside] = self.byte_ids[np.frombuffer(b"".join(words), dtype=np.uint8)]
        after = np.tile(np.minimum(np.arange(1, width + 2), width), (n, 1))
        before = np.tile(np.concatenate([[width], np.arange(width)]), (n, 1))
        ranks = self._ranks(symbol[:, :width], symbol[:, 1:])
        tree = np.full((n, 2 * width), _NONE, dtype=np.int64)
        tree[:, width:] = np.where(ranks < 0, _NONE, ranks * width + np.arange(width))
        level = width // 2
        while level:
            tree[:, level : 2 * level] = np.minimum(tree[:, 2 * level : 4 * level : 2], tree[:, 2 * level + 1 : 4 * level : 2])
            level //= 2
        rows = np.arange(n)
        while True:
            best = tree[rows, 1]
            open_ = best < _NONE
            rows, best = rows[open_], best[open_]
            if not len(rows):
                break
            at, rank = best % width, best // width
            gone = after[rows, at]
            follow, lead = after[rows, gone], before[rows, at]
            symbol[rows, at] = self.merged[rank]
            symbol[rows, gone] = -1
            after[rows, at] = follow
            before[rows, follow] = at
            here = self._ranks(symbol[rows, at], symbol[rows, follow])
            ahead = self._ranks(symbol[rows, lead], symbol[rows, at])
            tree[rows, width + gone] = _NONE
            tree[rows, width + at] = np.where(here < 0, _NONE, here * width + at)
            led = lead < width
            tree[rows[led], width + lead[led]] = np.where(ahead < 0, _NONE, ahead * width + lead)[led]
            line = np.concatenate([rows, rows, rows[led]])
            node = width + np.concatenate([gone, at, lead[led]])
            for _ in range(width.bit_length() - 1):
                node = node >> 1
                tree[line, node] = np.minimum(tree[line, 2 * node], tree[line, 2 * node + 1])
        left = symbol[:, :width]
        return left[left >= 0].astype(np.int32), (left >= 0).sum(axis=1)

    def _learn(self, keys: list[object]) -> None:
        """Split and merge the text of keys not seen before, and keep their ids."""
        split = [SPLIT.findall(k[0] if isinstance(k, tuple) else " " + k) for k in keys]
        words = sorted({w for parts in split for w in parts}, key=len)
        raw = [w.encode("utf-8", "replace") for w in words]
        sizes = np.fromiter(map(len, raw), dtype=np.int64, count=len(raw))
        order = np.argsort(sizes, kind="stable")
        flat, counts, at = [], [], 0
        while at < len(raw):  # words of like length share a batch of trees
            width = 1 << int(max(sizes[order[at]], 2) - 1).bit_length()
            stop = int(np.searchsorted(sizes[order], width, side="right"))
            stop = min(stop, at + max(1, BATCH_SYMBOLS // width))
            ids, n = self.merge([raw[i] for i in order[at:stop]])
            flat.append(ids)
            counts.append(n)
            at = stop
        starts = np.concatenate([[0], np.cumsum(np.concatenate(counts))])
        place = {words[i]: k for k, i in enumerate(order)}
        number = np.array([place[w] for parts in split for w in parts], dtype=np.int64)
        ids, offsets = gather(np.concatenate(flat), starts, number)
        base = len(self.known)
        self.known.update((k, base + i) for i, k in enumerate(keys))
        self.flat = np.concatenate([self.flat, ids])
        ends = offsets[np.cumsum([len(parts) for parts in split])]
        self.starts = np.concatenate([self.starts, self.starts[-1] + ends])

    def _keys(self, text: str) -> list[object]:
        """Cut a text where no word can cross: a string stands for itself after a space, a 1-tuple for itself."""
        if SPACE_RUN.search(text):
            return [w[1:] if w[0] == " " else (w,) for w in SPLIT.findall(text)]
        first, *rest = text.split(" ")
        return [(first,), *rest] if first else rest

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, one after the other, and the offsets of each text's ids."""
        if len(self.known) > KEPT_WORDS:
            self._forget()
        if not self.known:
            self.known = {(t, "special"): i for i, t in enumerate(self.special)}
            self.flat = np.array(list(self.special.values()), dtype=np.int32)
            self.starts = np.arange(len(self.special) + 1)
        keys: list[object] = []
        ends = [0]
        for text in texts:
            if text and self.special_split and any(t in text for t in self.special):
                for k, part in enumerate(self.special_split.split(text)):
                    keys.extend([(part, "special")] if k % 2 else self._keys(part) if part else [])
            elif text:
                keys.extend(self._keys(text))
            ends.append(len(keys))
        if new := set(keys) - self.known.keys():
            self._learn(list(new))
        number = np.fromiter(map(self.known.__getitem__, keys), dtype=np.int64, count=len(keys))
        ids, offsets = gather(self.flat, self.starts, number)
        return ids, offsets[np.array(ends)]

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes that all ids stand for, and where each id's bytes start."""
        return gather(self.piece_bytes, self.piece_start, ids)


def gather(flat: np.ndarray, starts: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join the runs ``flat[starts[i]:starts[i + 1]]`` for each ``i`` in ``number``; also the runs' offsets."""
    first = starts[number]
    size = starts[number + 1] - first
    offsets = np.concatenate([[0], np.cumsum(size)])
    return flat[np.repeat(first - offsets[:-1], size) + np.arange(offsets[-1])], offsets


def encode_column(df: DataFrame, pairs: BytePairs, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the token ids of each whole text as an ``array<int>`` column (replacing one of that name).

    Null and empty texts get an empty array.  Special tokens written in a text become their
    id, as the ``tokenizers`` library has it.  Other columns pass through unchanged.
    """
    shared = df.sparkSession.sparkContext.broadcast(pairs)  # a fixed vocabulary, whatever the data

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value
        for batch in batches:
            texts, row = batch.column(text), 0
            while row < len(texts):
                part, size, stop = [], 0, row
                while stop < len(texts) and size < PIECE_CHARS:
                    part.append(texts[stop].as_py())
                    size += len(part[-1] or "")
                    stop += 1
                found, offsets = encoder.encode(part)
                column = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(found, pa.int32()))
                yield with_columns(batch.slice(row, stop - row), {ids: column})
                row = stop

    schema = T.StructType([f for f in df.schema if f.name != ids] + [T.StructField(ids, T.ArrayType(T.IntegerType()))])
    return df.mapInArrow(add, schema)


def decode_column(df: DataFrame, pairs: BytePairs, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the text that each array of token ids stands for (replacing a column of that name).

    Null and empty arrays give an empty text; bytes that are no UTF-8 become U+FFFD.
    """
    shared = df.sparkSession.sparkContext.broadcast(pairs)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = shared.value
        for batch in batches:
            for row in range(0, batch.num_rows, 256):
                part = batch.slice(row, 256)
                lists = part.column(ids)
                size = np.asarray(lists.value_lengths().fill_null(0), dtype=np.int64)
                raw, at = decoder.decode(np.asarray(lists.flatten(), dtype=np.int64))
                ends = at[np.concatenate([[0], np.cumsum(size)])]
                column = pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(raw)])
                try:
                    column = column.cast(pa.string())
                except pa.ArrowInvalid:
                    column = pa.array([x.decode("utf-8", "replace") for x in column.to_pylist()], pa.string())
                yield with_columns(part, {text: column})

    schema = T.StructType([f for f in df.schema if f.name != text] + [T.StructField(text, T.StringType())])
    return df.mapInArrow(add, schema)


def tokenizer_file(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode the ids again, and report size and digests of both.

    A digest of the ids (decimal, joined by commas) and one of the decoded text make two
    tokenizer runs comparable without storing either.
    """
    pairs = BytePairs.load(tokenizer_file())
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    encoded = encode_column(documents, pairs).drop("text")
    decoded = decode_column(encoded, pairs)
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
