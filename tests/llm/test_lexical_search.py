"""Ranked search against scoring every document for every item."""

import math
import re
from collections import Counter

import pytest

from rivulet.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def all_scores(docs, items, top):
    """Every document scored for every item, in whole numbers."""
    held = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n, total = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * d + 1))) for t, d in df.items()}
    out = []
    for item, text in items:
        scores = []
        for doc, c in held:
            m = 75 + 25 * sum(c.values()) * n // total
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if t in c)
            scores.append((-score, doc))
        out += [(item, k + 1, doc, -score) for k, (score, doc) in enumerate(sorted(scores)[:top]) if score < 0]
    return sorted(out)


@pytest.mark.parametrize("pass_chars, bucket, top", [(1 << 22, 4096, 20), (3000, 64, 3)])
def test_search_matches_scoring_all(spark, data_dir, monkeypatch, pass_chars, bucket, top):
    monkeypatch.setattr(lexical_search, "PASS_CHARS", pass_chars)
    monkeypatch.setattr(lexical_search, "BUCKET", bucket)
    docs = [tuple(r) for r in spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{data_dir}/sf0.01/benchmark.parquet").select("item_id", "text").collect()]
    docs += [(5000 + i, docs[3][1]) for i in range(300)]  # many copies tie
    docs += [(6000, None), (6001, ""), (6002, "?! --"), (6003, "ÀÉ été_ÉTÉ x9"), (6004, "the " * 50_000)]
    items += [(900, None), (901, "..."), (902, "the the the"), (903, "été ÉTÉ X9 x9"), (904, docs[3][1])]
    table = spark.createDataFrame([(*d, "x", 1.0) for d in docs], "doc_id long, text string, terms string, length double").repartition(6)
    got = lexical_search.search(table, spark.createDataFrame(items, "item_id long, text string"), top)
    assert sorted(map(tuple, got.collect())) == all_scores(docs, items, top)


def test_search_without_documents_or_items(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one two")], "item_id long, text string")
    assert lexical_search.search(docs, items).count() == 0
    some = spark.createDataFrame([(1, "one two"), (2, None), (None, "one")], "doc_id long, text string")
    assert lexical_search.search(some, items.limit(0)).count() == 0
    assert [tuple(r)[:3] for r in lexical_search.search(some, items).collect()] == [(1, 1, 1)]
