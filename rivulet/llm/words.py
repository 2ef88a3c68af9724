"""Vectorised word handling on Arrow text columns.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return, so the text's UTF-8 bytes can be scanned as one numpy array.  Null texts
have no words.  Word and window keys are 64-bit hashes computed from the bytes alone: they
are the same in every process, on every machine and for every batch size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Texts are scanned in pieces of about this many bytes, so memory does not follow batch size.
PIECE_BYTES = 1 << 16

_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys evenly (an invertible finaliser), so any bits of them can be used."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    out = []
    for base in (_BASE, inverse):
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def _room(size: int) -> int:
    """Table length for texts of this many bytes: a power of two, so that few tables are built."""
    return 1 << int(max(size + 1, 2 * PIECE_BYTES) - 1).bit_length()


class Words:
    """The words of consecutive texts: byte spans, hashes and the text each belongs to.

    ``first[i]:first[i + 1]`` are the words of text ``i``.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        """``bounds``: byte offsets of the texts in ``data``."""
        self.data, self.bounds, self._total = data, bounds, None
        solid = np.empty(len(data) + 1, dtype=bool)
        np.not_equal(data, 0x20, out=solid[:-1])
        solid[:-1] &= (data - np.uint8(9)) > 4  # wraps below 9
        solid[-1] = False
        edge = np.empty(len(data) + 1, dtype=bool)
        edge[0] = solid[0]
        np.not_equal(solid[1:], solid[:-1], out=edge[1:])
        inner = bounds[1:-1]
        cut = inner[(inner > 0) & (inner < len(data))]
        cut = np.unique(cut[solid[cut] & solid[cut - 1]])  # a word touches the next text's first word
        marks = np.flatnonzero(edge)
        if len(cut):
            marks = np.sort(np.concatenate([marks, cut, cut]))
        self.start, self.end = marks[0::2], marks[1::2]
        self.first = np.searchsorted(self.start, bounds)

    @property
    def text_of(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes of each span ``start:end``."""
        if self._total is None:
            power, _ = _powers(_room(len(self.data)))
            self._total = np.empty(len(self.data) + 1, dtype=np.uint64)
            self._total[0] = 0
            np.cumsum((self.data + np.uint64(1)) * power[: len(self.data)], out=self._total[1:])
        _, inverse = _powers(_room(len(self.data)))
        return mix((self._total[end] - self._total[start]) * inverse[start] + (end - start).astype(np.uint64))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        return self.spans(self.start, self.end)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` consecutive words, over text borders too."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        out *= _BASE
        out += hashes[k : k + n]
    return mix(out)


def pieces(texts: pa.Array | pa.ChunkedArray, piece_bytes: int = PIECE_BYTES) -> Iterator[tuple[int, int, Words]]:
    """Scan a string column piece by piece: (first row, row after the last, their words)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
        if isinstance(texts, pa.ChunkedArray):
            texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string())
    if not len(texts):
        return
    if texts.null_count:
        texts = texts.fill_null("")
    large = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    kind = np.int64 if large else np.int32
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(texts):
        stop = int(np.searchsorted(bounds, bounds[row] + piece_bytes, side="right")) - 1
        stop = min(max(stop, row + 1), len(texts))
        yield row, stop, Words(raw[bounds[row] : bounds[stop]], bounds[row : stop + 1] - bounds[row])
        row = stop
