"""Sequence packing and token alignment against the tokenizer libraries and plain models."""

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict
from functools import lru_cache

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rivulet.llm import sequence_packing, token_alignment

ODD_TEXTS = [
    None, "", " ", "\n", " \n x", "a\n\nb", "a \n b  c ", "a\t b\r\nc", "x▁y z", "<|endoftext|> a<|endoftext|>b <s> </s><unk>",
    "é éx", "　中文 字", "İI ΑΣ 'S don't", "a\x1c b\x00", "  b 'll ' s", "12345 6", "﻿a \U0001f642\U0001f642",
]


def read(name, mode="r"):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), mode) as file:
        return file.read()


def noise(seed, n):
    """Made-up texts of characters that tokenizers treat apart."""
    rng = random.Random(seed)
    return ["".join(rng.choices(" \n\t aaB.'s1é中́", k=rng.randrange(60))) for _ in range(n)]


def table(spark, texts, **more):
    rows = [(i, t, *(v for v in more.values())) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", *(f"{c} string" for c in more)]))


def fewest(lengths, size):
    """Least number of sequences for a few pieces, over all ways to split them."""

    @lru_cache(None)
    def need(left):
        if not left:
            return (0, 0)
        best = (99, 0)
        for i, n in enumerate(left):
            bins, used = need(left[:i] + left[i + 1 :])
            best = min(best, (bins, used + n) if bins and used + n <= size else (bins + 1, n))
        return best

    return need(tuple(lengths))[0]


def test_dominating_sets_keep_a_best_packing():
    rng = random.Random(5)
    fixed = 0
    for _ in range(400):
        size = rng.randrange(8, 40)
        lengths = [rng.randrange(1, size + 1) for _ in range(rng.randrange(1, 9))]
        counts = np.bincount(lengths, minlength=size + 1)
        groups = sequence_packing.dominating(counts, size)
        fixed += sum(g.bins for g in groups)
        rest = np.repeat(np.arange(size + 1), counts).tolist()
        assert sum(g.bins for g in groups) + fewest(rest, size) == fewest(lengths, size)
    assert fixed > 400


def packing(rows, size):
    """Check that sequences have no gaps and fit; returns how many there are."""
    bins = defaultdict(list)
    for r in rows:
        bins[r["sequence_id"]].append((r["offset"], r["length"]))
    for held in bins.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= size
    return len(bins)


@pytest.mark.parametrize("size", [16, 4096])
def test_packed_documents_hold_the_tokenizers_ids(spark, data_dir, size):
    texts = [r["text"] for r in spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("text").collect()]
    texts += ODD_TEXTS + noise(1, 500) + ["<|startoftext|>A<|endoftext|> b"]
    tokenizer = read("word_bpe_49k.json")
    rows = sequence_packing.packed(table(spark, texts, length="x", piece="y").repartition(5), tokenizer, size).collect()
    plain = Tokenizer.from_str(tokenizer)
    got = {(r["doc_id"], r["piece"]): (r["start"], r["length"], r["ids_crc32"]) for r in rows}
    want = {}
    for doc, text in enumerate(texts):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        for k in range(0, len(ids), size):
            part = np.array(ids[k : k + size], dtype="<u4")
            want[doc, k // size] = (k, len(part), zlib.crc32(part.tobytes()))
    assert got == want and len(rows) == len(want)
    least = -(-sum(r["length"] for r in rows) // size)
    assert least <= packing(rows, size) <= least * 1.02 + 1


def test_packing_no_documents(spark):
    assert sequence_packing.packed(table(spark, []), read("word_bpe_49k.json")).count() == 0


def plain_alignment(texts):
    """The same results token by token, with the tokenizer libraries' own output."""
    a_tokens = Tokenizer.from_str(read("byte_bpe_50k.json"))
    a_tokens.encode_special_tokens = True
    names = a_tokens.get_vocab(with_added_tokens=False)
    letters = token_alignment.byte_encoder(read("byte_bpe_50k.json"))[1]
    assert len(names) >= len(letters)
    b_tokens = SentencePieceProcessor(model_proto=read("piece_bpe_32k.model", "rb"))

    def b_bytes(i):
        piece = b_tokens.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b_tokens.is_byte(i) else piece.replace("▁", " ").encode()

    out, held = [], Counter()
    for text in texts:
        a = a_tokens.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_tokens.encode(text) if text else []
        raw = (" " + text).encode() if text else b""
        if b"".join(letters[i] for i in a) != raw or b"".join(map(b_bytes, b)) != raw:
            a, b = [], []
        a_end, b_end = np.cumsum([len(letters[i]) for i in a], dtype=int).tolist(), np.cumsum([len(b_bytes(i)) for i in b], dtype=int).tolist()
        links = [
            (a[i], b[j]) for i in range(len(a)) for j in range(len(b))
            if max([0, *a_end][i], [0, *b_end][j]) < min(a_end[i], b_end[j])
        ]
        groups, low = [], 0
        for cut in sorted(set(a_end) & set(b_end)):
            inside = lambda ids, ends: ",".join(str(x) for x, e in zip(ids, ends, strict=True) if low < e <= cut)
            groups.append(inside(a, a_end) + "|" + inside(b, b_end))
            low = cut
        held.update(set(links))
        out.append((len(a), len(b), len(groups), links, ";".join(groups)))
    most = defaultdict(int)
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    return [
        (n_a, n_b, n_groups, len(links), sum(held[p] == most[p[0]] for p in links), sum(held[p] for p in links),
         hashlib.sha256(groups.encode()).hexdigest() if groups else "")
        for n_a, n_b, n_groups, links, groups in out
    ]


@pytest.mark.parametrize("lane, block", [(3, 50), (token_alignment.LANE_TOKENS, token_alignment.BLOCK_PAIRS)])
def test_alignment_matches_token_by_token(spark, data_dir, monkeypatch, lane, block):
    monkeypatch.setattr(token_alignment, "LANE_TOKENS", lane)
    monkeypatch.setattr(token_alignment, "BLOCK_PAIRS", block)
    stories = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").where("length(text) < 1500").limit(60)
    texts = [r["text"] for r in stories.collect()] + ODD_TEXTS + noise(2, 150)
    docs = table(spark, texts, block="x", pair="y").repartition(3)
    rows = token_alignment.aligned(docs, read("byte_bpe_50k.json"), read("piece_bpe_32k.model", "rb")).collect()
    assert [tuple(r)[1:] for r in sorted(rows)] == plain_alignment(texts)


def test_aligning_no_documents(spark):
    docs = table(spark, [])
    assert token_alignment.aligned(docs, read("byte_bpe_50k.json"), read("piece_bpe_32k.model", "rb")).count() == 0
