"""Each operator against a plain model of what it computes, on small generated texts."""

import hashlib
import itertools
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rivulet.llm import (
    benchmark_leaks,
    byte_pairs,
    html_text,
    isolation_forest,
    license_scan,
    near_duplicates,
    rule_classifier,
    shared_passages,
    similar_lines,
    statistics,
    transcripts,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(text or "")


def grams(text, size):
    found = words(text)
    return list(zip(*(found[k:] for k in range(size)), strict=False))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, shared passages, blank, null and one very long text."""
    rng = random.Random(5)
    vocabulary = [f"w{rng.randrange(10**6)}" for _ in range(400)]
    prose = lambda n: "\n".join(" ".join(rng.choices(vocabulary, k=12)) for _ in range(n))
    base, passage = prose(10), prose(2)
    out = [base, base, base.replace(vocabulary[3], "changed"), None, "", " \n\t ", "two words", "two words", prose(3000)]
    for _ in range(25):
        changed = base.split(" ")
        changed[rng.randrange(len(changed))] = "edit"
        out += [" ".join(changed), prose(3) + "\n" + passage, prose(rng.randrange(1, 8))]
    return dict(enumerate(out))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, i, "x") for i, t in texts.items()]
    rows.append(rows[0])  # a repeated row, and columns named like the operators' own
    return spark.createDataFrame(rows, "doc_id long, text string, signature int, line_key string").repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def test_near_duplicates_match_all_pairs(docs, none, texts):
    sets = {i: set(grams(t, 5)) or ({tuple(words(t))} if words(t) else set()) for i, t in texts.items()}
    links, least = Counter(), {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a != b and sets[a] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]):
                links[a] += 1
    for _ in range(5):
        for a in sets:
            for b in sets:
                if sets[a] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]):
                    least[a] = least[b] = min(least[a], least[b])
    got = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {i: (least[i], links[i]) for i in sets}
    assert near_duplicates.near_duplicates(none).count() == 0
    kept = near_duplicates.keep_one_per_class(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(least.values())


def test_dropping_near_duplicates_leaves_other_texts_in_place(spark):
    number = F.col("id") % 299  # the last text is a copy of the first
    text = F.concat_ws(" ", F.transform(F.sequence(F.lit(1), F.lit(12)), lambda k: F.concat(F.lit("w"), number * 100 + k)))
    docs = spark.range(0, 300, 1, 3).select(F.col("id").alias("doc_id"), text.alias("text"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = near_duplicates.keep_one_per_class(docs).select("doc_id", F.spark_partition_id().alias("part")).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sorted(r.doc_id for r in rows) == list(range(299))
    homes = {(r.part, r.doc_id // 100) for r in rows}
    assert len(homes) == len({part for part, _ in homes}) == 3


def test_signatures_of_unrelated_long_texts_differ(spark):
    rows = [(k, " ".join(f"{k}w{n}" for n in range(1000))) for k in range(2)]
    a, b = (r.signature for r in near_duplicates.signatures(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert len(a) == len(b) == near_duplicates.VALUES and sum(x == y for x, y in zip(a, b, strict=True)) < 10


def test_repeated_lines_match_all_pairs(docs, none, texts):
    lines = [(i, k, frozenset(words(x))) for i, t in texts.items() for k, x in enumerate((t or "").split("\n"))]
    lines = [x for x in lines if x[2]]
    by_word = {}
    for at, line in enumerate(lines):
        for w in line[2]:
            by_word.setdefault(w, []).append(at)
    expected = set()
    for at, (i, k, s) in enumerate(lines):
        common = Counter(b for w in s for b in by_word[w] if b < at)
        if any(9 * n >= 4 * (len(s) + len(lines[b][2])) for b, n in common.items()):
            expected.add((i, k))
    assert {tuple(r) for r in similar_lines.repeated_lines(docs).collect()} == expected
    assert similar_lines.repeated_lines(none).count() == 0
    left = similar_lines.deduplicated(docs)
    assert left.columns == docs.columns and {3, 4, 5} <= {r.doc_id for r in left.collect()}


def test_short_lines_repeat_too(spark):
    rows = [(1, "Menu\nRead more\n吾輩は猫である\na b c d"), (2, "Read more\nRead less\n\n吾輩は猫である"), (3, "a b c d e\nMenu\na b c")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in similar_lines.repeated_lines(frame).collect()} == {(2, 0), (2, 3), (3, 0), (3, 1)}
    assert {r.doc_id: r.text for r in similar_lines.deduplicated(frame).collect()} == {1: rows[0][1], 2: "Read less\n", 3: "a b c"}


def test_line_dedup_keeps_columns_of_any_name(spark):
    rows = [(1, "one two", "p", 7, "x"), (2, "one two\nthree", "q", 13, "y"), (3, "one two", "r", 7, "z"), (None, "one two", "s", 7, None)]
    names = ["doc_id", "text", "gone_id", "n_chars", "doc"]
    frame = spark.createDataFrame(rows, "doc_id long, text string, gone_id string, n_chars long, doc string")
    left = similar_lines.deduplicated(frame)
    assert left.columns == names
    assert sorted(map(tuple, left.collect()), key=str) == sorted([rows[0], (2, "three", "q", 5, "y"), rows[3]], key=str)


def test_lines_of_a_frequent_word_all_meet():
    """A frequent word's lines are dealt into blocks; each two of them still share a group."""
    word = np.full(40, (8 * 18 << 56) | 5, dtype=np.uint64)  # a word that occurs 2**18 times: four blocks
    row, meeting = similar_lines.meetings(word, np.arange(40, dtype=np.uint64))
    groups = [set(meeting[row == i].tolist()) for i in range(40)]
    assert all(len(a) == 4 and a & b for a in groups for b in groups)
    rare = np.array([7, 9], dtype=np.uint64)
    assert [x.tolist() for x in similar_lines.meetings(rare, rare)] == [[0, 1], [7, 9]]


def test_word_maps_tell_long_lines_apart():
    """Maps differ in no more bits than the lines in words, and in many for lines of other words."""
    rng = np.random.default_rng(1)
    for size in (20, 64, 65, 150):
        words = rng.integers(0, 1 << 56, 2 * size, dtype=np.uint64)
        near = np.concatenate([words[2:size], words[size : size + 2]])
        maps = similar_lines.word_maps(np.concatenate([words[:size], near, words[size:]]), np.arange(4) * size)
        assert maps.shape == (3, 2)
        apart = similar_lines.map_difference(maps[[0, 0]], maps[[1, 2]], np.array([size, size]))
        assert apart[0] <= 4 and apart[1] > 2 * size // 9


def test_shared_passages_match_window_search(docs, none, texts):
    first, removed, kept = {}, {}, {}
    for i, t in texts.items():
        for w in grams(t, 13):
            first.setdefault(w, i)
    for i, t in texts.items():
        cover = {k + j for k, w in enumerate(grams(t, 13)) if first[w] < i for j in range(13)}
        removed[i], kept[i] = len(cover), " ".join(w for k, w in enumerate(words(t)) if k not in cover)
    rows = shared_passages.without_repeats(docs).collect()
    assert len(rows) == docs.count()
    assert all((r.n_removed, r.kept, r.n_words) == (removed[r.doc_id], kept[r.doc_id], len(words(texts[r.doc_id]))) for r in rows)
    assert shared_passages.without_repeats(none).count() == 0


def test_benchmark_leaks_match_sliding_windows(spark, docs, none, texts):
    leaked = " ".join(words(texts[0])[20:50])
    changed = " ".join([*words(texts[0])[60:95], "other"])
    items = {1: leaked, 2: changed, 3: "not in any of the texts at all", 4: "two  words", 5: None, 6: " ", 7: words(texts[0])[7]}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    expected = {}
    for i, t in texts.items():
        for item, x in items.items():
            want, have = grams(x, 5), grams(t, 5)
            width = min(len(want), len(have))
            for k in range(len(have) - width + 1) if want and set(want) & set(have) else ():
                n = sum((Counter(want) & Counter(have[k : k + width])).values())
                if 9 * n >= 4 * (len(want) + width):
                    expected[i, item] = max(expected.get((i, item), 0), n / (len(want) + width - n))
    for i, t in texts.items():
        expected |= {(i, item): 1.0 for item in (4, 7) if tuple(words(items[item])) in grams(t, len(words(items[item])))}
    assert {(6, 4), (0, 7)} <= expected.keys()
    got = {(r.doc_id, r.item_id): r.similarity for r in benchmark_leaks.leaks(docs, benchmark).collect()}
    assert got == pytest.approx(expected) and (0, 1) in got and (0, 2) in got
    assert benchmark_leaks.leaks(none, benchmark).count() == 0
    kept = {r.doc_id for r in benchmark_leaks.drop_leaking(docs, benchmark).collect()}
    assert kept == set(texts) - {i for i, item in expected if item in (1, 2, 3)}


def test_documents_shorter_than_the_item_leak_too(spark):
    item = [f"w{k}" for k in range(44)]
    rows = [(1, " ".join(item[:38])), (2, " ".join(item[:35])), (3, " ".join([*item, "more"]))]
    benchmark = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    got = {r.doc_id: (r.similarity, r.start_word, r.n_words) for r in benchmark_leaks.leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()}
    assert got == {1: (34 / 40, 0, 38), 3: (1.0, 0, 44)}


def test_byte_pairs_match_the_tokenizers_library(docs, texts):
    from tokenizers import Tokenizer

    path = byte_pairs.tokenizer_file()
    known, pairs = Tokenizer.from_file(path), byte_pairs.BytePairs.load(path)
    odd = ["a  b\n \nc", "<|endoftext|>é<|endoftext|> x", "x" * 3000, " 　 日本 👩‍👧 1²", "it's  'S", None]
    ids, at = pairs.encode(odd)
    assert [ids[a:b].tolist() for a, b in zip(at, at[1:], strict=False)] == [known.encode(t or "", add_special_tokens=False).ids for t in odd]
    back = byte_pairs.decode_column(byte_pairs.encode_column(docs, pairs), pairs)
    assert all(r.decoded == (r.text or "") for r in back.collect())


def test_statistics_match_plain_counts():
    rng = random.Random(8)
    made = [None, "", *("".join(rng.choice("ab é\n#\t") for _ in range(rng.randrange(90))) for _ in range(300))]
    got = statistics.count(pa.array(made, pa.string()))
    for i, t in enumerate(made):
        threes, cover, seen, again = grams(t, 3), set(), set(), 0
        for k, g in enumerate(threes):
            cover |= {k, k + 1, k + 2} if threes.count(g) > 1 else set()
        for line in filter(words, (t or "").split("\n")):
            again += line in seen
            seen.add(line)
        assert (got["n_words"][i], got["n_repeat_words"][i], got["n_dup_lines"][i]) == (len(words(t)), len(cover), again)
        assert (got["word_chars"][i], got["n_symbols"][i]) == (sum(map(len, words(t))), (t or "").count("#"))


def test_classifier_learns_and_forest_finds_outliers(spark):
    rng = random.Random(9)
    good = lambda: " ".join(f"w{rng.randrange(500)}" for _ in range(80))
    rows = [(i, good() if i % 5 else "### $$$ " * 40, int(i % 5 > 0)) for i in range(400)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    measured = statistics.add_statistics(frame, keep=["doc_id"])
    model = rule_classifier.fit_on_labels(measured, frame.select("doc_id", "quality"))
    held = measured.where(rule_classifier.is_held_out()).join(frame, "doc_id")
    right = held.select(((model.score() >= 0.5).cast("int") == F.col("quality")).alias("ok")).collect()
    assert right and sum(r.ok for r in right) >= 0.95 * len(right)
    empty = rule_classifier.fit(measured.withColumn("label", F.lit(None).cast("int")))
    assert measured.select(empty.score().alias("s")).first().s == 0.5
    rare = spark.createDataFrame([(1000, "!" * 500 + " 12345" * 60)], "doc_id long, text string")
    both = measured.union(statistics.add_statistics(rare, keep=["doc_id"]))
    scored = isolation_forest.add_anomaly(both, isolation_forest.fit(both))
    assert scored.orderBy(F.desc("anomaly")).first().doc_id == 1000


def test_forest_grows_from_the_lowest_hashes_of_a_large_table(spark, monkeypatch):
    monkeypatch.setattr(isolation_forest, "TREES", 2)
    monkeypatch.setattr(isolation_forest, "TREE_ROWS", 100)
    rows = spark.range(20_000).select(F.col("id").alias("doc_id"), F.concat_ws(" ", F.array_repeat(F.lit("ab"), (F.col("id") % 97).cast("int"))).alias("text"))
    measured = statistics.add_statistics(rows, keep=["doc_id"]).cache()
    taken = []
    monkeypatch.setattr(isolation_forest, "IsolationForest", lambda found: taken.extend(found.tolist()))
    isolation_forest.fit(measured)
    first = measured.orderBy(F.xxhash64(F.col("doc_id").cast("string")), "doc_id").limit(200)
    assert taken == [list(r) for r in first.select(*statistics.shares().values()).collect()]


def test_forest_cut_ignores_documents_that_the_base_rules_drop(spark, tmp_path):
    rng = random.Random(4)
    text = lambda n, mark="": " ".join(f"w{rng.randrange(500)}{mark}" for _ in range(n))
    # Made-up documents: usual ones, good ones too short for the base rules, and poor ones full of marks.
    rows = [(i, text(rng.randrange(80, 120)), 1) for i in range(900)]
    rows += [(i, "!1# " * 2, 1) for i in range(900, 950)] + [(i, text(80, "!?#7"), 0) for i in range(950, 960)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    frame.select("doc_id", "text").write.parquet(f"{tmp_path}/documents.parquet")
    frame.select("doc_id", "quality").write.parquet(f"{tmp_path}/labels.parquet")
    kept = {r.doc_id for r in isolation_forest.judged_documents(spark, str(tmp_path)).where("kept").collect()}
    assert not kept & set(range(900, 960)) and len(kept) >= 898


def test_html_keeps_layout_and_hides_the_hidden():
    page = "<title>t</title><p>a<p>b<ul><li>one<li>two</ul><table><td>x<td>y<tr><td>long<td>z</table><div hidden>no<p>no</div>end &amp;"
    assert html_text.render(page) == "a\n\nb\n\n- one\n- two\n\nx     y\nlong  z\n\nend &"
    assert [html_text.render(x) for x in (None, "", "<", "</p>", "<div><!-- x")] == ["", "", "<", "", ""]


def test_html_shows_all_that_a_browser_shows():
    shown = {
        '<p title="The hidden cost of tea">a</p><p class="menu hidden md:flex">b</p>': "a\n\nb",
        "<p title='display:none'>a<p style='color:red; DISPLAY : none'>b<p hidden=''>c<p data-x=1 hidden>d<p style=display:none>e": "a",
        "<html><head><title>t</title><meta charset=utf-8><h1>a</h1>b": "a\n\nb",
        "<head><title>t</title><script>x</script> a <b>b</b>": "a b",
        "<p>a <svg><title>t</title><defs><text>no</text></defs><path d='M0'/><text x=1>b</text><text>c</text></svg> d": "a\nb\nc\nd",
        "a<select><option>b<option selected>c</select>d": "a\nb\nc\nd",
    }
    assert {page: html_text.render(page) for page in shown} == shown


def test_html_keeps_the_layout_of_common_pages():
    shown = {
        "<ul><li><p>one</p></li><li> two</ul>": "- one\n\n- two",
        "<ul><li></li><li>two<ul><li>in</ul><li>three</ul>": "-\n- two\n  - in\n- three",
        "a<br><br>b<br>c": "a\n\nb\nc",
        "<div>a<br></div><div>b</div>": "a\nb",
        "<div><table><tr><td>x</div>y</td><td>z</td></tr></table></div>": "xy  z",
        "<table><tr><td colspan=2>both<td>c<tr><td>long one<td>b<td>d</table>": "both         c\nlong one  b  d",
        "<table><tr><td rowspan=2>a<td>b<tr><td>c<tr><td>d<td>e</table>": "a  b\n   c\nd  e",
        "<table><tr><td colspan=2>a wide heading<tr><td>a<td>b</table>": "a wide heading\na  b",
        "<ol start=3><li>c<li>d<li value=9>i<li>j</ol>": "3. c\n4. d\n9. i\n10. j",
        "<b><p>x</b>y</p>": "xy",
    }
    assert {page: html_text.render(page) for page in shown} == shown


def test_deep_nesting_takes_linear_time():
    events = lambda n: sum(1 for _ in html_text.build("<div>" * n + "x" + "</div>" * n))
    assert events(200_000) == 400_001
    assert html_text.render("<div><span>" * 100_000 + "x") == "x"


def test_licenses_are_stated_or_inherited(spark):
    rows = [("r/LICENSE", "Released under the MIT License."), ("r/a/b.txt", "text"), ("r/c.txt", "x\nLicensed under the Apache License, Version 2.0."), ("q/d.txt", None), (None, "x")]
    got = {r.path: (r.license, r.license_path) for r in license_scan.scan(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got == {"r/LICENSE": ("MIT", "r/LICENSE"), "r/a/b.txt": ("MIT", "r/LICENSE"), "r/c.txt": ("Apache-2.0", "r/c.txt"), "q/d.txt": (None, None)}


def test_license_tags_are_exact_and_prose_states_nothing(spark):
    # Made-up lines: tags, notices, and prose that only speaks of licences.
    said = {
        "// SPDX-License-Identifier: GPL-2.0-only": "GPL-2.0-only",
        "<!-- SPDX-License-Identifier: MIT -->": "MIT",
        "# SPDX-License-Identifier: (MIT OR Apache-2.0) AND BSD-2-Clause": "(MIT OR Apache-2.0) AND BSD-2-Clause",
        "This project is licensed under the terms of the MIT license.": "MIT",
        "This file is licensed under the Apache License, Version 2.0": "Apache-2.0",
        "He was licensed under the new law, version 2.0 of the Apache tribe act": None,
        "The GNU General Public License is a series of free software licenses, and version 3 was published in 2007": None,
        "Drivers must renew their license every ten years": None,
    }
    frame = spark.createDataFrame([(line, f"x\n{line}\ny") for line in said], "path string, text string")
    frame = frame.withColumn("path", F.sha2("path", 256))
    got = {r.path: r.license for r in license_scan.scan(frame).collect()}
    assert {line: got[hashlib.sha256(line.encode()).hexdigest()] for line in said} == said


def test_whole_licenses_and_wrapped_headers_are_told_apart(spark):
    whole = {name: text for name, text in reversed(license_scan.known_texts()) if len(text) > 600}
    rows = [(f"{name}/LICENSE", f"Copyright 2020 A. Author\n\n{text}") for name, text in whole.items()]
    header = "# This Source Code Form is subject to the terms of the Mozilla\n# Public License, v. 2.0. If a copy of the MPL was not\n# distributed with this file, You can obtain one at\n# http://mozilla.org/MPL/2.0/.\n\nx = 1\n"
    rows.append(("MPL-2.0/a.py", header))
    got = {r.path: r.license for r in license_scan.scan(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got == {path: path.split("/")[0] for path, _ in rows} and {"ISC", "BSD-2-Clause", "AGPL-3.0", "GPL-2.0"} <= whole.keys()


def test_transcripts_come_back_in_turns(spark):
    model = transcripts.fit(spark.createDataFrame([], "text string, starts array<struct<line:int,role:string>>"))
    # A made-up exchange.
    raw = spark.createDataFrame([(1, "User: first\nline\n\nAssistant: second"), (2, None), (3, " ")], "id int, text string")
    got = {r.id: [tuple(t) for t in r.turns] for r in transcripts.formatted(raw, model).collect()}
    assert got == {1: [("user", "first\nline"), ("assistant", "second")], 2: [], 3: []}


def test_decoding_finds_the_likeliest_course(spark):
    # Made-up transcripts of marked, unmarked and blank lines, and one to learn from.
    learnt = spark.createDataFrame([("User: a?\nAI: b\nc\nd?\nBot: e", [(0, "user"), (1, "assistant"), (3, "user"), (4, "assistant")])], "text string, starts array<struct<line:int,role:string>>")
    model = start, step, feature = transcripts.fit(learnt)
    rng = random.Random(3)
    for _ in range(30):
        lines = [rng.choice(["User: a?", "b", "c?", "", "AI: d", "System: e"]) for _ in range(rng.randrange(1, 6))]
        if not any(lines):
            continue
        seen, bare = transcripts.observe(lines)
        score = lambda way, seen=seen: start[way[0]] + sum(feature[s, x] for s, x in zip(way, seen, strict=True)) + sum(step[a, b] for a, b in zip(way, way[1:], strict=False))
        best = max(score(way) for way in itertools.product(range(6), repeat=len(lines)))
        likely = []
        for way in itertools.product(range(6), repeat=len(lines)):
            if score(way) > best - 1e-9:
                turns = []
                for state, line in zip(way, bare, strict=True):
                    turns += [[transcripts.ROLES[state // 2], []]] if state % 2 == 0 or not turns else []
                    turns[-1][1].append(line)
                likely.append([(role, "\n".join(told).strip()) for role, told in turns])
        assert transcripts.decode("\n".join(lines), model) in likely


def test_word_digest_is_of_utf8(spark, none):
    frame = spark.createDataFrame([(1, "é  b")], "doc_id long, text string")
    row = shared_passages.without_repeats(frame).select(F.sha2("kept", 256).alias("h")).first()
    assert row.h == hashlib.sha256("é b".encode()).hexdigest()
