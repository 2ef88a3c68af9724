"""Connected components of a link table that may be far larger than one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.tables import stored


def _joined_to_least(edges: DataFrame, smaller_only: bool) -> DataFrame:
    """Link the neighbours of each node to the least of them, instead of to the node."""
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    moved = edges.join(least, "a")
    if smaller_only:
        own = least.select(F.col("a").alias("b"), "least")
        return moved.select("b", "least").union(own).where("b <> least").distinct()
    return moved.where("b > a").select("b", "least").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the edges ``(a, b)``; a component is named by its least node.

    Alternates two steps that turn each component into a star around its least node; the
    number of rounds grows with the logarithm of the component's size and no step holds a
    node's neighbours in one place.  Edges from a node to itself are ignored.
    """
    stars = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    mark = None
    while True:
        both = stars.union(stars.select("b", "a"))
        large = stored(_joined_to_least(both, smaller_only=False).toDF("a", "b"), "links")
        stars = stored(_joined_to_least(large, smaller_only=True).toDF("a", "b"), "links")
        now = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == mark:
            break
        mark = now
    heads = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(heads)


class Union:
    """Components within one task: joins rows of an array and remembers each row's root."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        """Join the rows ``left[i]`` and ``right[i]``; the least row of a component is its root."""
        apart = self.root[left] != self.root[right]
        for a, b in zip(self.root[left[apart]].tolist(), self.root[right[apart]].tolist(), strict=True):
            while self.root[a] != a:
                a = int(self.root[a])
            while self.root[b] != b:
                b = int(self.root[b])
            self.root[max(a, b)] = min(a, b)
        if apart.any():
            while not np.array_equal(up := self.root[self.root], self.root):
                self.root = up
