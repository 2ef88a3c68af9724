"""Counts over whole texts that the quality operators judge documents by.

The counts come as one struct column, so that they cannot clash with a table's own columns.
Null and empty texts, and texts of white space alone, have zero words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.llm.tables import with_columns
from rivulet.llm.words import mix, pieces, windows

COLUMN = "text_statistics"
COUNTS = {
    "n_words": "words",
    "word_chars": "characters in words",
    "n_symbols": "characters of #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line of the text",
    "n_repeat_words": "words in three-word runs found twice or more in the text",
    "n_lines": "lines with a word",
    "n_capitals": "ASCII capital letters",
    "n_marks": "exclamation and question marks",
    "n_digits": "ASCII digits",
    "n_echoes": "words equal to the word before them",
}
SYMBOLS = b"#*$%&|<>"
# Rows handed back at a time, as they may carry whole texts.
BATCH_ROWS = 500


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: does it occur twice or more, and did it occur before?"""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    same = ranked[1:] == ranked[:-1]
    again, shared = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    again[order[1:][same]] = True
    shared[order[1:][same]] = shared[order[:-1][same]] = True
    return shared, again


def count(texts: pa.Array) -> dict[str, np.ndarray]:
    """All counts of each text."""
    out = {name: np.zeros(len(texts), dtype=np.int64) for name in COUNTS}
    for low, high, words in pieces(texts):
        data, bounds, first = words.data, words.bounds, words.first
        if not len(words.start):
            continue

        def per_text(flag: np.ndarray, edges: np.ndarray) -> np.ndarray:
            total = np.concatenate([[0], np.cumsum(flag)])
            return total[edges[1:]] - total[edges[:-1]]

        hashes, text_of = words.hashes(), words.text_of
        letter = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        here = {"n_words": np.diff(first), "word_chars": per_text(letter[words.end] - letter[words.start], first)}
        here["n_symbols"] = per_text(np.isin(data, np.frombuffer(SYMBOLS, dtype=np.uint8)), bounds)
        here["n_capitals"] = per_text((data - np.uint8(65)) < 26, bounds)
        here["n_digits"] = per_text((data - np.uint8(48)) < 10, bounds)
        here["n_marks"] = per_text((data == 33) | (data == 63), bounds)
        same = np.zeros(len(hashes), dtype=bool)
        same[1:] = (hashes[1:] == hashes[:-1]) & (text_of[1:] == text_of[:-1])
        here["n_echoes"] = per_text(same, first)

        owner = mix(text_of.astype(np.uint64))
        covered = np.zeros(len(hashes), dtype=bool)
        if len(hashes) > 2:
            inside = np.flatnonzero(text_of[2:] == text_of[:-2])
            shared, _ = _repeated(windows(hashes, 3)[inside] ^ owner[inside])
            for k in range(3):
                covered[inside[shared] + k] = True
        here["n_repeat_words"] = per_text(covered, first)

        cuts = np.unique(np.concatenate([bounds, np.flatnonzero(data == 10) + 1]))
        start, stop = cuts[:-1], cuts[1:]
        stop = stop - ((data[stop - 1] == 10) & (stop > start))
        word = np.searchsorted(words.start, start)
        solid = np.flatnonzero((word < len(words.start)) & (words.start[np.minimum(word, len(words.start) - 1)] < stop))
        lines, line_text = words.spans(start[solid], stop[solid]), text_of[word[solid]]
        _, again = _repeated(lines ^ mix(line_text.astype(np.uint64)))
        edges = np.searchsorted(line_text, np.arange(high - low + 1))
        here["n_lines"], here["n_dup_lines"] = np.diff(edges), per_text(again, edges)
        for name, values in here.items():
            out[name][low:high] = values
    return out


def add_statistics(df: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add the struct column ``text_statistics``; ``keep`` names the other columns to pass on (default all)."""
    kept = [c for c in (keep if keep is not None else df.columns) if c != COLUMN]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, batch.num_rows, BATCH_ROWS):
                part = batch.slice(row, BATCH_ROWS)
                counts = count(part.column(text))
                struct = pa.StructArray.from_arrays([pa.array(v) for v in counts.values()], names=list(counts))
                yield with_columns(part.select(kept), {COLUMN: struct})

    fields = T.StructType([T.StructField(name, T.LongType()) for name in COUNTS])
    needed = df.select(*dict.fromkeys([*kept, text]))
    return needed.mapInArrow(add, T.StructType([df.schema[c] for c in kept] + [T.StructField(COLUMN, fields)]))


def shares() -> dict[str, Column]:
    """Size-free measures of a text, made from its counts; all are 0 for a text without words."""
    get = lambda name: F.col(f"{COLUMN}.{name}").cast("double")
    per = lambda name, whole: get(name) / F.greatest(get(whole), F.lit(1.0))
    return {
        "log_words": F.log1p(get("n_words")),
        "word_length": per("word_chars", "n_words"),
        "symbols": per("n_symbols", "n_words"),
        "repeated_lines": per("n_dup_lines", "n_lines"),
        "repeated_words": per("n_repeat_words", "n_words"),
        "capitals": per("n_capitals", "word_chars"),
        "marks": per("n_marks", "n_words"),
        "digits": per("n_digits", "word_chars"),
        "echoes": per("n_echoes", "n_words"),
    }
