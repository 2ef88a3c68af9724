"""Quality classifier: a sparse ensemble of readable rules over text statistics.

Shallow trees propose rules (the conditions on the way to each node), a lasso-penalised
logistic regression keeps the few that matter and weighs them, and the result is compiled
into one Spark column expression, so that scoring needs no model at run time.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.statistics import COLUMN, add_statistics, shares
from rivulet.llm.tables import perhaps_among, stored

# (measure, is it "at most"?, bound)
Condition = tuple[str, bool, float]


@dataclass
class RuleEnsemble:
    """Weighted conjunctive rules over the measures of ``statistics.shares``."""

    intercept: float
    rules: list[tuple[tuple[Condition, ...], float]] = field(default_factory=list)

    def score(self) -> Column:
        """Probability of good quality, from the ``text_statistics`` column."""
        total = F.lit(self.intercept)
        for conditions, weight in self.rules:
            total = total + F.when(holds(conditions, shares()), F.lit(weight)).otherwise(F.lit(0.0))
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))

    def describe(self) -> list[str]:
        """One line per rule, heaviest first."""
        text = lambda cs: " and ".join(f"{name} {'<=' if below else '>'} {bound:.4g}" for name, below, bound in cs)
        return [f"{weight:+.3f} if {text(cs)}" for cs, weight in sorted(self.rules, key=lambda r: -abs(r[1]))]


def holds(conditions: tuple[Condition, ...], measures: dict[str, Column]) -> Column:
    """Do all conditions of a rule hold?"""
    return reduce(Column.__and__, [measures[n] <= b if below else measures[n] > b for n, below, b in conditions])


def tree_rules(root: object, names: list[str]) -> set[tuple[Condition, ...]]:
    """The conditions on the path from the root to every other node of a fitted Spark ML tree."""
    found, open_ = set(), [(root, ())]
    while open_:
        node, path = open_.pop()
        if path:
            found.add(path)
        if node.getClass().getSimpleName() == "InternalNode":
            name, bound = names[node.split().featureIndex()], node.split().threshold()
            for child, below in ((node.leftChild(), True), (node.rightChild(), False)):
                tighter = {(n, b): v for n, b, v in path}
                old = tighter.get((name, below), bound)
                tighter[name, below] = min(old, bound) if below else max(old, bound)
                open_.append((child, tuple(sorted((n, b, v) for (n, b), v in tighter.items()))))
    return found


def fit(labelled: DataFrame, label: str = "label", trees: int = 12, depth: int = 3, penalty: float = 0.002) -> RuleEnsemble:
    """Learn from rows with ``text_statistics`` and a 0/1 label (1: good); null labels are left out.

    All labelled rows take part; Spark ML trains on them in place.  With no rows, or rows of
    one class only, the ensemble has no rules and scores every text by that class's share
    (one half without rows).
    """
    rows = labelled.where(F.col(label).isNotNull()).select(COLUMN, F.col(label).cast("double").alias("label"))
    n, good = rows.agg(F.count("*"), F.sum("label")).first()
    if not n or good in (0, n):
        return RuleEnsemble({0: -9.0, n: 9.0}[good] if n else 0.0)
    names = list(shares())
    measured = stored(rows.select("label", *(c.alias(name) for name, c in shares().items())), "measures")
    ready = VectorAssembler(inputCols=names, outputCol="features").transform(measured).select("label", "features")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, featureSubsetStrategy="onethird").fit(ready)
    rules = sorted(set().union(*(tree_rules(t._call_java("rootNode"), names) for t in forest.trees)))
    columns = {name: F.col(name) for name in names}
    flags = F.array(*(holds(rule, columns).cast("double") for rule in rules))
    marked = stored(measured.select("label", flags.alias("flags")), "rule-flags")
    marked = marked.select("label", array_to_vector("flags").alias("features"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=30, tol=1e-4, standardization=False).fit(marked)
    kept = [(r, float(w)) for r, w in zip(rules, lasso.coefficients.toArray(), strict=True) if w]
    return RuleEnsemble(float(lasso.intercept), kept)


def is_held_out(doc_id: str = "doc_id") -> Column:
    """A fixed fifth of the documents, whose labels are never learnt from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def fit_on_labels(measured: DataFrame, labels: DataFrame) -> RuleEnsemble:
    """Fit on documents with ``doc_id`` and ``text_statistics``, leaving out the held-out fifth."""
    known = labels.select("doc_id", "quality").where(~is_held_out() & F.col("quality").isNotNull())
    return fit(stored(measured.join(known, "doc_id"), "labelled-statistics"), "quality")


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for quality and tell which scores are on unseen labels.

    Documents without words are scored like all others, by the rules that hold for zeros.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    measured = stored(add_statistics(documents, keep=["doc_id"]), "statistics")
    model = fit_on_labels(measured, spark.read.parquet(f"{folder}/labels.parquet"))
    scores = measured.select("doc_id", is_held_out().alias("held_out"), model.score().alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """Documents whose score reaches ``least``; all their columns stay as they are."""
    ids = labels.select("doc_id").where(~is_held_out())
    # A few rows too many do no harm: the labels are joined to the statistics, which are far smaller than the texts.
    known = perhaps_among(docs.select("doc_id", "text"), F.col("doc_id"), ids, "known").where("known")
    model = fit_on_labels(add_statistics(known, keep=["doc_id"]), labels)
    return add_statistics(docs).where(model.score() >= least).drop(COLUMN)
