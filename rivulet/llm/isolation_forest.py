"""Quality rules: an isolation forest over rule statistics finds anomalous documents.

Each tree splits a small random sample at random; rows that end up alone after few splits
are anomalous.  The cut between normal and anomalous is calibrated on labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.statistics import COLUMN, add_statistics, shares
from rivulet.llm.tables import stored

# A tree sees this many rows by design: small samples are what isolates anomalies early.
TREE_ROWS = 256
TREES = 100


def path_length(n: np.ndarray | int) -> np.ndarray:
    """Mean depth at which a random tree isolates one of ``n`` rows."""
    n = np.maximum(np.asarray(n, dtype=float), 1)
    harmonic = np.log(np.maximum(n - 1, 1)) + 0.5772156649
    return np.where(n > 2, 2 * harmonic - 2 * (n - 1) / n, np.where(n == 2, 1.0, 0.0))


class IsolationForest:
    """Random trees as arrays: feature (-1 at a leaf), bound, children, and depth at leaves."""

    def __init__(self, rows: np.ndarray, trees: int = TREES, tree_rows: int = TREE_ROWS, seed: int = 7):
        self.rng = np.random.RandomState(seed)
        self.nodes: list[tuple[int, float, int, int, float]] = []
        self.roots = []
        size = min(tree_rows, len(rows))
        self.usual = max(float(path_length(size)), 1e-9)
        self.limit = int(np.ceil(np.log2(max(size, 2))))
        for _ in range(trees if len(rows) else 0):
            self.roots.append(self._grow(rows[self.rng.choice(len(rows), size, replace=False)], 0))
        table = np.array(self.nodes, dtype=float).reshape(-1, 5)
        self.feature, self.left, self.right = (table[:, k].astype(int) for k in (0, 2, 3))
        self.bound, self.depth = table[:, 1], table[:, 4]
        del self.nodes, self.rng

    def _grow(self, rows: np.ndarray, depth: int) -> int:
        at = len(self.nodes)
        low, high = rows.min(axis=0), rows.max(axis=0)
        varied = np.flatnonzero(high > low)
        if depth >= self.limit or not len(varied):
            self.nodes.append((-1, 0.0, at, at, depth + float(path_length(len(rows)))))
            return at
        feature = int(self.rng.choice(varied))
        bound = float(self.rng.uniform(low[feature], high[feature]))
        self.nodes.append((feature, bound, at, at, 0.0))
        below = rows[:, feature] <= bound
        left, right = self._grow(rows[below], depth + 1), self._grow(rows[~below], depth + 1)
        self.nodes[at] = (feature, bound, left, right, 0.0)
        return at

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly of each row: near 1 for rows isolated at once, about one half for usual ones."""
        total = np.zeros(len(rows))
        for root in self.roots:
            node = np.full(len(rows), root)
            for _ in range(self.limit):
                feature = self.feature[node]
                right = rows[np.arange(len(rows)), feature] > self.bound[node]
                node = np.where(feature < 0, node, np.where(right, self.right[node], self.left[node]))
            total += self.depth[node]
        return 2.0 ** (-total / max(len(self.roots), 1) / self.usual)


def fit(measured: DataFrame) -> IsolationForest:
    """Grow a forest from rows spread evenly over the table by a hash of their id.

    The forest takes the ``TREES * TREE_ROWS`` rows of the lowest hashes.  Ordering under a limit
    sends that many rows of every partition to the driver, so a bound on the hash first
    leaves about twice as many rows in all, whatever the table's size.
    """
    wanted = TREES * TREE_ROWS
    order = F.xxhash64(F.col("doc_id").cast("string"))
    share = min(1.0, 2 * wanted / max(measured.count(), 1))
    low = measured.where(order <= F.lit(min(int(share * 2**64) - 2**63, 2**63 - 1)))
    rows = low.orderBy(order, "doc_id").limit(wanted).select(*(c.alias(n) for n, c in shares().items()))
    return IsolationForest(rows.toPandas().to_numpy(dtype=float).reshape(-1, len(shares())))


def add_anomaly(measured: DataFrame, forest: IsolationForest) -> DataFrame:
    """Add the column ``anomaly`` (0 to 1) to rows with ``text_statistics``."""
    shared = measured.sparkSession.sparkContext.broadcast(forest)  # TREES trees of at most 2 * TREE_ROWS nodes

    def score(parts: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for columns in parts:
            yield pd.Series(shared.value.score(np.column_stack(columns)))

    return measured.withColumn("anomaly", F.pandas_udf(score, "double")(*shares().values()))


def calibrate(scored: DataFrame, labels: DataFrame, lost: float = 0.002) -> float:
    """The lowest anomaly, in thousandths, above which at most the share ``lost`` of good rows lies.

    Without labelled good rows nothing is called anomalous.
    """
    good = labels.where(F.col("quality") == 1).select("doc_id")
    step = F.ceil(F.col("anomaly") * 1000).cast("int").alias("step")
    counts = sorted(map(tuple, scored.join(good, "doc_id").groupBy(step).count().collect()), reverse=True)  # 1,001 rows at most
    total, above, cut = sum(n for _, n in counts), 0, 1000
    for at, n in counts:
        above += n
        cut = at
        if above > lost * total:
            break
    return cut / 1000


def base_failed() -> Column:
    """Fewer than 50 words, or more than half of the words in repeated three-word runs."""
    get = lambda name: F.col(f"{COLUMN}.{name}")
    return (get("n_words") < 50) | (100 * get("n_repeat_words") > 50 * get("n_words"))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Rule statistics of every document and whether it is kept: base rules first, then the forest."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    measured = stored(add_statistics(documents, keep=["doc_id"]), "statistics")
    scored = stored(add_anomaly(measured, fit(measured)), "anomaly")
    # Good documents that the base rules drop anyway are the oddest, and would use up the allowance.
    cut = calibrate(scored.where(~base_failed()), spark.read.parquet(f"{folder}/labels.parquet"))
    counts = [F.col(f"{COLUMN}.{n}").alias(n) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return scored.select(
        "doc_id",
        *counts,
        base_failed().alias("base_failed"),
        (~base_failed() & (F.col("anomaly") <= cut)).alias("kept"),
        "anomaly",
    )
