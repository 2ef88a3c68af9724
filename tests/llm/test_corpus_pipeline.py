"""The corpus pipeline over a small made-up corpus with planted copies, repeated lines and benchmark items."""

import random

import pytest

import corpus_pipeline

# Made-up documents: clean prose, and what each stage should catch.
RNG = random.Random(11)
COMMON = [f"w{k}" for k in range(600)]


def prose(lines=8):
    return "\n".join(" ".join(RNG.choices(COMMON, k=12)) for _ in range(lines))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    texts = {k: prose() for k in range(300)}
    item = " ".join(RNG.choices(COMMON, k=30))
    texts |= {1000 + k: "### $$$ 123 " * 60 for k in range(60)}  # poor
    near = texts[0].split("\n")
    texts[2000] = "\n".join(" ".join([*x.split(" ")[:-3], "p", "q", "r"]) if k == 3 else x for k, x in enumerate(near))
    texts[2001] = texts[1]
    texts[2002] = f"{prose(4)}\n{item}\n{prose(4)}"
    texts[2003] = f"{texts[2].splitlines()[0]}\n{prose(6)}"
    rows = [(k, t, "en", "made-up", len(t)) for k, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    labels = [(k, int(k < 1000), 0) for k in texts if k < 2000]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts, item


def test_each_stage_takes_out_its_own(spark, corpus):
    folder, texts, _ = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    left = lambda name: {r.doc_id: r.text for r in stages[name](spark, docs, folder).collect()}
    clean = set(range(300))
    good = left("quality classifier")
    assert not {k for k in good if 1000 <= k < 2000} and len(clean & good.keys()) >= 295
    lines = left("line dedup")
    assert clean <= lines.keys() and all(lines[k] == texts[k] for k in clean)
    assert 2001 not in lines and lines[2003] == "\n".join(texts[2003].split("\n")[1:])
    copies = left("near duplicates")
    assert clean <= copies.keys() and not {2000, 2001} & copies.keys()
    assert texts.keys() - left("benchmark decontamination").keys() == {2002}
    for name in list(stages)[:-1]:
        assert stages[name](spark, docs, folder).columns == docs.columns


def test_whole_run_keeps_clean_documents_and_their_texts(spark, corpus):
    folder, texts, item = corpus
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert len(set(range(300)) & rows.keys()) >= 295 and not {1000, 2001, 2002} & rows.keys()
    assert all(rows[k].text == texts[k] for k in rows if k < 300) and all(item not in r.text for r in rows.values())
