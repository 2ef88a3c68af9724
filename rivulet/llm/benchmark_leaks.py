"""Benchmark decontamination: find benchmark items that documents repeat, word for word or nearly.

A document is compared with an item through windows of the item's own length, or as a whole
if it is shorter than the item.  Windows
with too few of the benchmark's shingles cannot be similar enough and are left out; the
others get a SimHash fingerprint.  Fingerprints are cut into one block more than the
allowed Hamming distance, so that any two within the distance agree on a block: an equality
join on blocks finds them all.  The similarity of what it finds is then computed exactly.
Everything runs as DataFrame operations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.tables import stored

SHINGLE_WORDS = 5
# Least weighted Jaccard similarity of shingles, as a fraction; a shingle weighs as often as it occurs.
ALIKE = (4, 5)
# Windows at the least similarity differ from the item in 10 of 64 bits on average, with deviation 3.
RADIUS = 20
BITS = 64


def shingled(df: DataFrame, text: str = "text", size: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``shingles``: a hash of every ``size`` consecutive words, in order; none for shorter and null texts.

    Take the array apart with the ``outer`` functions: before the others, Spark tests whether
    the array is empty, and would split the text once more for every word to do so.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[ \t-\r]+"), lambda w: w != "")
    held = df.withColumn("words", words)
    starts = F.slice("words", 1, F.greatest(F.size("words") - (size - 1), F.lit(0)))
    gram = lambda w, i: F.xxhash64(w, *(F.get("words", i + k) for k in range(1, size)))
    return held.withColumn("shingles", F.transform(starts, gram)).drop("words")


def least_common(size: Column, width: Column) -> Column:
    """Shingles that an item of ``size`` and a window of ``width`` shingles must share to be similar enough."""
    return F.ceil((size + width) * ALIKE[0] / (ALIKE[0] + ALIKE[1])).cast("int")


def fingerprinted(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: the SimHash ``fingerprint`` of its ``shingles`` array, each occurrence counting once."""
    rows = df.select(*keys, F.explode_outer("shingles").alias("shingle"))
    bit = lambda k: F.shiftright("shingle", k).bitwiseAND(F.lit(1))
    votes = rows.groupBy(*keys).agg(
        F.collect_list("shingle").alias("shingles"), *(F.sum(2 * bit(k) - 1).alias(f"bit{k}") for k in range(BITS))
    )
    ones = (F.when(F.col(f"bit{k}") > 0, F.shiftleft(F.lit(1).cast("long"), k)).otherwise(F.lit(0).cast("long")) for k in range(BITS))
    return votes.select(*keys, "shingles", reduce(Column.bitwiseOR, ones).alias("fingerprint"))


def blocks() -> Column:
    """The fingerprint's ``RADIUS + 1`` blocks as an array of (number, bits)."""
    edges = [k * BITS // (RADIUS + 1) for k in range(RADIUS + 2)]
    cut = lambda a, b: F.shiftright("fingerprint", a).bitwiseAND(F.lit((1 << (b - a)) - 1))
    return F.array(*(F.struct(F.lit(k).alias("number"), cut(a, b).alias("bits")) for k, (a, b) in enumerate(zip(edges, edges[1:], strict=False))))


def common_weight(left: str, right: str) -> Column:
    """Occurrences that two shingle arrays share."""
    times = lambda array, x: F.size(F.filter(array, lambda y: y == x))
    return F.aggregate(F.array_intersect(left, right), F.lit(0), lambda total, x: total + F.least(times(left, x), times(right, x)))


def short_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Places of items of one to four words: such an item is a single shingle, so only an equal one is similar."""
    n_words = F.size(F.filter(F.split("text", r"[ \t-\r]+"), lambda w: w != ""))
    short = benchmark.select("item_id", "text", n_words.alias("n_words")).where(F.col("n_words").between(1, SHINGLE_WORDS - 1)).distinct()
    found = documents.sparkSession.createDataFrame([], "doc_id long, item_id long, similarity double, start_word int, n_words int")
    for row in short.select("n_words").distinct().collect():  # four numbers at most
        items = shingled(short.where(F.col("n_words") == row.n_words), size=row.n_words).select("item_id", F.get("shingles", F.lit(0)).alias("shingle"))
        held = shingled(documents, size=row.n_words).select("doc_id", F.posexplode_outer("shingles").alias("at", "shingle"))
        first = held.join(items, "shingle").groupBy("doc_id", "item_id").agg(F.min("at").alias("start_word"))
        found = found.unionByName(first.select("*", F.lit(1.0).alias("similarity"), F.lit(row.n_words).alias("n_words")))
    return found


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, similarity, start_word, n_words)``: the best match of each document and item.

    Takes ``docs(doc_id, text)`` and ``benchmark(item_id, text)``.  Items of fewer than five
    words match where they occur word for word; null and blank texts match nothing.  Rows
    that share an id are judged by their own texts; equal rows count once.
    """
    documents = docs.select("doc_id", "text", F.xxhash64("text").alias("version"))
    items = shingled(benchmark.select("item_id", "text").distinct().withColumn("item", F.xxhash64("item_id", "text")))
    items = stored(items, "item-shingles").where(F.size("shingles") > 0).withColumn("size", F.size("shingles"))
    known = items.select("size", F.explode("shingles").alias("shingle")).distinct()

    measured = shingled(documents).withColumn("length", F.size("shingles"))
    found = measured.select("doc_id", "version", "length", F.posexplode_outer("shingles").alias("at", "shingle")).join(known, "shingle")
    places = found.groupBy("doc_id", "version", "length", "size").agg(F.sort_array(F.collect_set("at")).alias("places"))
    places = places.withColumn("width", F.least("length", "size"))
    # The window from a place on holds enough known shingles if the last one needed is near enough.
    least = least_common(F.col("size"), F.col("width"))
    last = lambda i: F.get("places", i + least - 1)
    full = F.transform("places", lambda p, i: F.when(last(i) < p + F.col("size"), p))
    whole = F.array(F.when(F.size("places") >= least, F.lit(0)))
    full = F.when(F.col("length") < F.col("size"), whole).otherwise(full)
    starts = places.select("doc_id", "version", "size", "width", F.explode_outer(full).alias("start")).where("start is not null")
    wanted = stored(starts.groupBy("doc_id", "version").agg(F.collect_list(F.struct("size", "width", "start")).alias("wanted")), "leak-places")

    texts = documents.join(wanted, ["doc_id", "version"]).dropDuplicates(["doc_id", "version"])
    window = shingled(texts).select("doc_id", "version", "shingles", F.explode("wanted").alias("window"))
    window = window.select("doc_id", "version", "window.*", F.expr("slice(shingles, window.start + 1, window.size)").alias("shingles"))
    windows = stored(fingerprinted(window, ["doc_id", "version", "size", "width", "start"]), "window-prints")
    prints = stored(fingerprinted(items, ["item_id", "item", "size"]), "item-prints").withColumnsRenamed({"shingles": "item_shingles", "fingerprint": "item_print"})
    prints = prints.select("*", F.col("item_print").alias("fingerprint"))

    near = windows.select("*", F.explode(blocks()).alias("block")).join(
        prints.select("item_id", "item", "size", "item_shingles", "item_print", F.explode(blocks()).alias("block")), ["size", "block"]
    )
    near = near.where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_print"))) <= RADIUS)
    # A pair that agrees on several blocks is taken at the first of them.
    agreed = lambda k, a, b: F.shiftright(F.col("fingerprint").bitwiseXOR(F.col("item_print")), a).bitwiseAND(F.lit((1 << (b - a)) - 1)) == 0
    edges = [k * BITS // (RADIUS + 1) for k in range(RADIUS + 2)]
    first = F.coalesce(*(F.when(agreed(k, a, b), F.lit(k)) for k, (a, b) in enumerate(zip(edges, edges[1:], strict=False))))
    pairs = near.where(F.col("block.number") == first).withColumn("common", common_weight("shingles", "item_shingles"))
    similar = pairs.where(F.col("common") >= least_common(F.col("size"), F.col("width")))
    similarity = (F.col("common") / (F.col("size") + F.col("width") - F.col("common"))).alias("similarity")
    best = similar.select("doc_id", "item_id", similarity, F.col("start").alias("start_word"), (F.col("width") + SHINGLE_WORDS - 1).alias("n_words"))
    best = best.unionByName(short_leaks(documents, benchmark))
    top = F.max(F.struct("similarity", (-F.col("start_word")).alias("back"), "n_words")).alias("top")
    return best.groupBy("doc_id", "item_id").agg(top).select(
        "doc_id", "item_id", "top.similarity", (-F.col("top.back")).alias("start_word"), "top.n_words"
    )


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that repeats a benchmark item, with the item and the place."""
    return leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))


def drop_leaking(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that repeat no benchmark item; all their columns stay as they are.

    Items of fewer than five words drop no document: clean texts hold such phrases by chance.
    """
    long_enough = benchmark.where(F.size(F.filter(F.split("text", r"[ \t-\r]+"), lambda w: w != "")) >= SHINGLE_WORDS)
    found = leaks(docs, long_enough).select(F.col("doc_id").alias("leaking_id")).distinct()
    return docs.join(found, docs["doc_id"].eqNullSafe(found["leaking_id"]), "left_anti")
