# All lines below are made up for the tests, malformed ones on purpose.
import os
import random
import uuid

import pytest
from pyspark.sql import functions as F

from rivulet.functions.text import comma_fields, tokens


@pytest.mark.parametrize(
    "line, expected",
    [
        ("a  b", ["a", "", "b"]),
        (" a", ["", "a"]),
        ("a b  ", ["a", "b"]),
        ("", [""]),
        (" ", []),
        ("   ", []),
        ("a\tb c", ["a\tb", "c"]),
        ("x \n", ["x", "\n"]),
    ],
)
def test_tokens_follow_jvm_split(spark, line, expected):
    got = spark.createDataFrame([(line,)], "line string").select(tokens(F.col("line")).alias("t")).first()["t"]
    assert got == expected


def test_comma_fields_drop_trailing_empty(spark):
    rows = spark.createDataFrame([("1,a,,",), (",,",), ("",), (",a",)], "line string")
    got = [r["f"] for r in rows.select(comma_fields(F.col("line")).alias("f")).collect()]
    assert got == [["1", "a"], [], [""], ["", "a"]]


def java_split(text, sep):
    """Plain-Python model of Java's String.split with a literal separator."""
    if text == "":
        return [""]
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@pytest.mark.parametrize("sep", [" ", ","])
def test_jvm_split_matches_model_on_random_text(spark, sep):

    from rivulet.functions.text import jvm_split

    rnd = random.Random(5)
    texts = ["".join(rnd.choice("ab ,\t") for _ in range(rnd.randint(0, 8))) for _ in range(3000)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, line string")
    got = {r["i"]: r["p"] for r in df.select("i", jvm_split(F.col("line"), sep).alias("p")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == java_split(t, sep), repr(t)
