"""License scan: which license each file of a tree is under.

Licence files, headers and single statements are compared with templates of whole licences,
standard headers and short notices by the cosine of TF-IDF vectors; files
without a statement inherit from the licence file in their nearest ancestor directory.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.tables import stored

# Usual short notices, by SPDX name.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license. Redistribution and use in source and binary forms",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License, CC BY 4.0",
    "CC-BY-NC-4.0": "Licensed under Creative Commons Attribution NonCommercial, CC BY-NC 4.0",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "MIT": "Released under the MIT License",
}
NOTICES = {
    "AGPL-3.0": "Licensed under the GNU Affero General Public License, version 3",
    "GPL-2.0": "Licensed under the GNU General Public License, version 2",
    "LGPL-2.1": "Licensed under the GNU Lesser General Public License, version 2.1",
    "LGPL-3.0": "Licensed under the GNU Lesser General Public License, version 3",
    "MIT": "This project is licensed under the terms of the MIT license",
    "MPL-2.0": "Licensed under the Mozilla Public License, version 2.0",
}
HEADERS = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
        on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for
        the specific language governing permissions and limitations under the License.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
}
GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} as
    published by the Free Software Foundation, either version {1} of the License, or (at your option) any later version.
    This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
    warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} for more details. You should have
    received a copy of the GNU {0} along with this program. If not, see https://www.gnu.org/licenses/."""
GNU = {"AGPL": "Affero General Public License", "GPL": "General Public License", "LGPL": "Lesser General Public License"}
HEADERS |= {f"{k}-{v}": GNU_HEADER.format(GNU[k], v.removesuffix(".0")) for k, v in [("AGPL", "3.0"), ("GPL", "2.0"), ("GPL", "3.0"), ("LGPL", "2.1"), ("LGPL", "3.0")]}
# What the Affero licence adds to the text of the GPL.
AFFERO = """Remote Network Interaction. If you modify the Program, your modified version must prominently offer all users
    interacting with it remotely through a computer network an opportunity to receive the Corresponding Source of your
    version by providing access to the Corresponding Source from a network server at no charge."""

STATEMENT = r"(?i)licen[sc]e|spdx|redistribution|permission to use"
# The comment that a file begins with.
HEADER = r"^\s*((?:/\*(?s:.*?)\*/|<!--(?s:.*?)-->|(?:[ \t]*(?:#|//|--|;|%)[^\n]*(?:\n\s*|$))++))"
# A whole text this similar to a template counts before any single line of it.
WHOLE = 0.8
# The machine-readable statement: a name, or several joined to an expression.
NAME = r"\(*[A-Za-z0-9][A-Za-z0-9.+-]*\)*"
TAG = rf"(?i:SPDX-License-Identifier):[ \t]*({NAME}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{NAME})*)"
LICENSE_FILE = r"(?i)^(licen[sc]e|copying)(\..*)?$"


def known_texts() -> list[tuple[str, str]]:
    """``(license, text)`` of all templates: whole licences, standard headers and short notices."""
    whole = {p.stem: p.read_text(encoding="utf-8") for p in sorted((Path(__file__).parent / "licenses").glob("*.txt"))}
    gpl = whole["GPL-3.0"]
    whole["AGPL-3.0"] = gpl.replace("GNU General", "GNU Affero General").replace("GNU GENERAL", "GNU AFFERO GENERAL") + AFFERO
    return [pair for texts in (whole, HEADERS, NOTICES, TEMPLATES) for pair in texts.items()]


def with_terms(texts: DataFrame) -> DataFrame:
    """Add ``terms``: all words of ``text`` and all pairs of neighbours, which tell a notice from prose on licences."""
    held = texts.withColumn("words", F.regexp_extract_all(F.lower("text"), F.lit(r"([a-z0-9]+)"), 1))
    pairs = F.transform(F.slice("words", 2, F.size("words")), lambda w, i: F.concat_ws(" ", F.get("words", i), w))
    return held.withColumn("terms", F.concat("words", pairs)).drop("words")


def vectors(texts: DataFrame, weights: DataFrame) -> DataFrame:
    """``(name, term, weight)`` of unit length for rows of ``(name, text)``."""
    terms = with_terms(texts).select("name", F.explode("terms").alias("term"))
    raw = terms.groupBy("name", "term").count().join(weights, "term").withColumn("weight", F.col("count") * F.col("idf"))
    norms = raw.groupBy("name").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    return raw.join(norms, "name").select("name", "term", (F.col("weight") / F.col("norm")).alias("weight"))


def scan(files: DataFrame, templates: dict[str, str] | None = None, least: float = 0.5) -> DataFrame:
    """``(path, license, similarity, license_path)`` for every distinct non-null path of ``files(path, text)``.

    A licence file is compared as a whole, any other file by its header, and both by all their
    lines; an SPDX tag counts first and is returned as written, then the most similar text, and ties
    go to the later name.  ``license_path`` is the file itself or the licence file it inherits from;
    all three are null where neither states a license.
    """
    spark = files.sparkSession
    texts = list(templates.items()) if templates else known_texts()
    known = spark.createDataFrame([(f"{name}\n{k}", text) for k, (name, text) in enumerate(texts)], "name string, text string")
    files = files.where("path is not null").select("path", "text")
    is_license = F.regexp_extract("path", r"([^/]*)$", 1).rlike(LICENSE_FILE)
    whole = F.when(is_license, F.col("text")).otherwise(F.regexp_extract("text", HEADER, 1))
    single = files.select("path", F.explode(F.split("text", "\n")).alias("text"), F.lit(False).alias("whole"))
    lines = single.unionByName(files.select("path", whole.alias("text"), F.lit(True).alias("whole"))).where(F.col("text").rlike(STATEMENT))
    lines = lines.withColumn("line", F.sha2("text", 256))
    lines = stored(lines, "license-lines")  # few, and read several times below
    # Statements repeat: each distinct one is compared once, weighted by all that occur.
    distinct = lines.groupBy("line").agg(F.first("text").alias("text"), F.count("*").alias("times"))
    counted = with_terms(distinct).select("times", F.explode(F.array_distinct("terms")).alias("term"))
    total = distinct.agg(F.sum("times").alias("total"))
    seen = counted.groupBy("term").agg(F.sum("times").alias("times"))
    own = with_terms(known).select(F.explode("terms").alias("term"), F.lit(0).alias("times"))
    weights = seen.unionByName(own).groupBy("term").agg(F.sum("times").alias("times")).join(F.broadcast(total))  # one row
    weights = weights.select("term", (F.log((1 + F.coalesce("total", F.lit(0))) / (1 + F.col("times"))) + 1).alias("idf"))

    left = vectors(distinct.select(F.col("line").alias("name"), "text"), weights).withColumnRenamed("name", "line")
    right = vectors(known, weights).withColumnsRenamed({"name": "license", "weight": "other"})
    cosine = left.join(right, "term").groupBy("line", "license").agg(F.sum(F.col("weight") * F.col("other")).alias("similarity"))
    cosine = cosine.withColumn("license", F.substring_index("license", "\n", 1))
    best = cosine.groupBy("line").agg(F.max(F.struct("similarity", "license")).alias("best")).where(F.col("best.similarity") >= least)
    tag = F.regexp_extract("text", TAG, 1)
    found = F.when(tag != "", F.struct(F.lit(1.0).alias("similarity"), tag.alias("license"))).otherwise(F.col("best"))
    sure = F.when(tag != "", 2).when(F.col("whole") & (F.col("best.similarity") >= WHOLE), 1).otherwise(0)
    stated = lines.join(best, "line", "left").select("path", sure.alias("sure"), found.alias("best")).where("best is not null")
    stated = stated.groupBy("path").agg(F.max(F.struct("sure", "best")).alias("top")).select("path", "top.best")

    folder = lambda path: F.regexp_extract(path, r"^(.*)/[^/]*$", 1)
    placed = files.select("path", folder("path").alias("folder")).distinct().join(stated, "path", "left")
    sources = placed.where(F.col("best").isNotNull() & is_license)
    sources = sources.groupBy(F.col("folder").alias("ancestor")).agg(F.max(F.struct("best", "path")).alias("source"))
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda k: F.array_join(F.slice(parts, 1, k), "/"))
    ancestors = placed.select("folder").distinct().select("folder", F.explode(above).alias("ancestor")).distinct()
    nearest = ancestors.join(sources, "ancestor").groupBy("folder").agg(F.max_by("source", F.length("ancestor")).alias("source"))
    found = placed.join(nearest, "folder", "left")
    license_path = F.when(F.col("best").isNotNull(), F.col("path")).otherwise(F.col("source.path"))
    chosen = F.coalesce("best", "source.best")
    return found.select("path", chosen["license"].alias("license"), chosen["similarity"].alias("similarity"), license_path.alias("license_path"))
