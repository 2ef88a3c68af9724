"""Token ids of whole texts, looked up word by word.

A text is cut before every space and line feed that follows a character other than white
space.  Tokens of the tokenizers used here never cross such a place, so a text's ids are
those of its parts, one after the other, and a part met before costs one dictionary look-up.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections import defaultdict
from collections.abc import Callable, Sequence
from itertools import chain, count, islice

import numpy as np
import regex

from rivulet.llm.byte_pairs import SPLIT, byte_letters, gather

# Parts kept in one Python worker, and their characters; beyond either the table starts anew.
KEPT_PARTS = 800_000
KEPT_CHARS = 1 << 24

# Below this character, Python and the tokenizer lower-case alike.
GREEK = "\u0370"

RUN = re.compile(r"\s[ \n]")
CUT = re.compile(r"(?<=\S)(?=[ \n])")

Encoder = Callable[[list[str]], list[Sequence[int]]]


def parts(text: str) -> list[object]:
    """The parts of a space followed by ``text``.

    A string stands for itself if it begins with a line feed, and otherwise for a space and
    itself; a 1-tuple stands for the string in it.
    """
    if text[:1] not in (" ", "\n") and not RUN.search(text):
        return text.replace("\n", " \n").split(" ")
    found = CUT.split(" " + text)
    return [(p,) if p[:2] == " \n" else p[1:] if p[0] == " " else p for p in found]


def written(part: object) -> str:
    """The piece of text that a part stands for."""
    return part[0] if isinstance(part, tuple) else part if part[:1] == "\n" else " " + part


class WordIds:
    """Ids of text parts under one or more tokenizers, kept from batch to batch."""

    def __init__(self, encoders: Sequence[Encoder]):
        """Each encoder takes pieces of text that begin with white space and returns their ids."""
        self.encoders = encoders
        self._forget()

    def _forget(self) -> None:
        self.known: defaultdict[object, int] = defaultdict(count().__next__)  # a new part gets the next number
        self.chars = 0
        self.flat = [np.zeros(0, dtype=np.int32) for _ in self.encoders]
        self.starts = [np.zeros(1, dtype=np.int64) for _ in self.encoders]

    def number(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of all texts' parts, valid until the next call, and where each text's begin.

        Every text is taken with a space before it; null and empty texts have no parts.
        """
        if len(self.known) > KEPT_PARTS or self.chars > KEPT_CHARS:
            self._forget()
        keys: list[object] = []
        first = [0]
        for text in texts:
            if text:
                keys += parts(text)
            first.append(len(keys))
        before = len(self.known)
        numbers = np.fromiter(map(self.known.__getitem__, keys), dtype=np.int64, count=len(keys))
        if len(self.known) > before:
            pieces = [written(p) for p in islice(reversed(self.known), len(self.known) - before)][::-1]
            for k, encode in enumerate(self.encoders):
                ids = encode(pieces)
                size = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids))
                flat = np.fromiter(chain.from_iterable(ids), dtype=np.int32, count=int(size.sum()))
                self.flat[k] = np.concatenate([self.flat[k], flat])
                self.starts[k] = np.concatenate([self.starts[k], self.starts[k][-1] + np.cumsum(size)])
            self.chars += sum(map(len, pieces))
        return numbers, np.array(first)

    def ids(self, numbers: np.ndarray, encoder: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Ids of numbered parts under one of the encoders, and where each part's begin."""
        return gather(self.flat[encoder], self.starts[encoder], numbers)


def word_encoder(tokenizer_json: str) -> Encoder:
    """Encoder of a ``tokenizers`` file that drops white space and splits words by a pattern.

    A special token written in a text becomes its id.  Words merged before are kept, in a bounded table.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    spec = json.loads(tokenizer_json)
    split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
    word = regex.compile(split.replace(r"\s", r"\p{White_Space}"))
    special = [t["content"] for t in spec["added_tokens"]]
    letters = {b: c for c, b in byte_letters().items()}
    model, normalizer = tokenizer.model, tokenizer.normalizer
    merged: dict[str, list[int]] = {}

    def words(piece: str) -> list[str]:
        if piece.isascii():
            return word.findall(piece.lower())
        if max(piece) < GREEK:
            return word.findall(unicodedata.normalize("NFC", piece).lower())
        return word.findall(normalizer.normalize_str(piece))

    def encode(pieces: list[str]) -> list[Sequence[int]]:
        if len(merged) > KEPT_PARTS:
            merged.clear()
        whole = "\n".join(pieces)
        marked = any(s in whole for s in special)
        out: list[Sequence[int]] = []
        for piece in pieces:
            if marked and any(s in piece for s in special):
                out.append(tokenizer.encode(piece, add_special_tokens=False).ids)
                continue
            ids: list[int] = []
            for w in words(piece):
                if w not in merged:
                    merged[w] = [t.id for t in model.tokenize("".join(map(letters.__getitem__, w.encode())))]
                ids += merged[w]
            out.append(ids)
        return out

    return encode


def byte_encoder(tokenizer_json: str) -> tuple[Encoder, list[bytes]]:
    """Encoder of a byte-level ``tokenizers`` file, and the bytes that each of its ids stands for.

    Special tokens written in a text are plain text.  The vocabulary lists its merges in rank order.
    """
    from tiktoken import Encoding

    letters = byte_letters()
    vocab = json.loads(tokenizer_json)["model"]["vocab"]
    special = {t["content"] for t in json.loads(tokenizer_json)["added_tokens"]}
    ranks = {bytes(map(letters.__getitem__, name)): i for name, i in vocab.items() if name not in special}
    encoding = Encoding("bytes", pat_str=SPLIT.pattern, mergeable_ranks=ranks, special_tokens={})
    names = [b""] * (max(ranks.values()) + 1)
    for name, i in ranks.items():
        names[i] = name
    return lambda pieces: [encoding.encode_ordinary(p) for p in pieces], names


def piece_encoder(model: bytes) -> tuple[Encoder, list[bytes]]:
    """Encoder of a ``sentencepiece`` model, and the bytes that each of its ids stands for."""
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=model)
    names = [processor.id_to_piece(i) for i in range(processor.get_piece_size())]
    if any(re.search("[^▁][▁\n]", name) for name in names):
        raise ValueError("pieces of this model cross the start of a word")
    space = [processor.piece_to_id("▁")]

    def encode(pieces: list[str]) -> list[Sequence[int]]:
        # The model puts a space before each piece that is not empty; one with a line feed first has none.
        ids = processor.encode([p[1:] if p[0] == " " else p for p in pieces], num_threads=1)
        return [space if p == " " else i if p[0] == " " else i[1:] for i, p in zip(ids, pieces, strict=True)]

    byte = re.compile("<0x([0-9A-F]{2})>")
    found = [bytes([int(m[1], 16)]) if (m := byte.fullmatch(n)) else n.replace("▁", " ").encode() for n in names]
    return encode, found
