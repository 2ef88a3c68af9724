"""Chat formatting: recover who speaks in a raw transcript and render its turns in one form.

A hidden Markov model has two states per role, for a turn's first line and for the lines
after it.  It sees each line's speaker marker and a few features; the most likely course of
states (Viterbi) cuts the transcript into turns even where markers are missing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
MARKER = re.compile(r"^\s*(?:#+\s*|\*\*|<\|)?(system|instructions?|user|human|question|q|assistant|ai|bot|answer|a)(?:\|>|\*\*|)\s*(?::\s*|(?<=\|>)|$)", re.I)
NAMES = {"system": 1, "instruction": 1, "instructions": 1, "user": 2, "human": 2, "question": 2, "q": 2}


def observe(lines: list[str]) -> tuple[np.ndarray, list[str]]:
    """A feature number from 0 to 15 for each line, and the lines without their markers."""
    seen, bare, blank = [], [], True
    for line in lines:
        found = MARKER.match(line)
        marker = NAMES.get(found[1].lower(), 3) if found else 0
        seen.append(4 * marker + 2 * blank + line.rstrip().endswith("?"))
        bare.append(line[found.end() :] if found else line)
        blank = not line.strip()
    return np.array(seen, dtype=int), bare


def fit(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log probabilities (start, step, line feature) from ``(text, starts)`` rows.

    ``starts`` is an array of (line number, role) saying where each turn of the text begins.
    Spark adds up counts of fixed size; every count starts at a small value, so that an empty
    table gives a model that trusts markers.
    """

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((6, 1 + 6 + 16))
        for batch in batches:
            for text, starts in zip(batch.column("text").to_pylist(), batch.column("starts").to_pylist(), strict=True):
                seen, _ = observe((text or "").split("\n"))
                first = {s["line"]: ROLES.index(s["role"]) for s in starts or [] if s["role"] in ROLES}
                state = before = None
                for k, feature in enumerate(seen.tolist()):
                    state = 2 * first[k] if k in first else None if state is None else state | 1
                    if state is not None:
                        total[state, 7 + feature] += 1
                        total[state, 0] += before is None
                        if before is not None:
                            total[before, 1 + state] += 1
                    before = state
        rows, columns = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(rows * 23 + columns), pa.array(total[rows, columns])], names=["cell", "n"])

    counts = np.full((6, 23), 0.1)
    for role in range(3):
        counts[2 * role, 7 + 4 * (role + 1) : 7 + 4 * (role + 2)] += 5  # a role's own marker opens its turns
        counts[2 * role + 1, 7:11] += 20
    for row in labelled.select("text", "starts").mapInArrow(tally, "cell long, n double").groupBy("cell").agg(F.sum("n").alias("n")).collect():  # 138 cells
        counts[divmod(row["cell"], 23)] += row["n"]
    for state in range(6):  # a line goes on only with its own turn
        counts[state, [1 + s for s in (1, 3, 5) if s != state | 1]] = 0
    counts[[1, 3, 5], 0] = 0
    share = lambda x, axis: np.log(np.maximum(x / x.sum(axis=axis, keepdims=True), 1e-300))
    return share(counts[:, 0], 0), share(counts[:, 1:7], 1), share(counts[:, 7:], 1)


def decode(text: str | None, model: tuple[np.ndarray, np.ndarray, np.ndarray]) -> list[tuple[str, str]]:
    """The turns of a transcript as (role, text); none for null and blank texts."""
    if not text or not text.strip():
        return []
    start, step, feature = model
    seen, bare = observe(text.split("\n"))
    score, back = start + feature[:, seen[0]], np.zeros((len(seen), 6), dtype=np.int8)
    for k in range(1, len(seen)):
        ways = score[:, None] + step
        back[k] = ways.argmax(axis=0)
        score = ways.max(axis=0) + feature[:, seen[k]]
    states = [int(score.argmax())]
    for k in range(len(seen) - 1, 0, -1):
        states.append(int(back[k, states[-1]]))
    turns: list[tuple[str, list[str]]] = []
    for state, line in zip(reversed(states), bare, strict=True):
        if state % 2 == 0 or not turns:
            turns.append((ROLES[state // 2], []))
        turns[-1][1].append(line)
    return [(role, "\n".join(lines).strip()) for role, lines in turns]


def formatted(transcripts: DataFrame, model: tuple[np.ndarray, np.ndarray, np.ndarray]) -> DataFrame:
    """Replace ``text`` by ``turns`` (role and text) and ``chat``, each turn as ``<|role|>``, its text and ``<|end|>``."""
    keys = [c for c in transcripts.columns if c not in ("text", "turns", "chat")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in batches:
            turns = [decode(x.as_py(), model) for x in batch.column("text")]
            chat = ["".join(f"<|{role}|>\n{text}\n<|end|>\n" for role, text in t) for t in turns]
            columns = [pa.array([[{"role": r, "text": x} for r, x in t] for t in turns], kind), pa.array(chat, pa.string())]
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in keys), *columns], names=[*keys, "turns", "chat"])

    schema = transcripts.select(*keys, F.lit(None).cast("array<struct<role:string,text:string>>").alias("turns"), F.lit("").alias("chat")).schema
    return transcripts.select(*keys, "text").mapInArrow(run, schema)
