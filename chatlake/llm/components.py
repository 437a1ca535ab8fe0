"""Connected components of links between numbered rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlake.plans.storage import table_stager


def local_roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All ends of the links a-b, and for each the smallest id it is connected with."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for end in (root[a], root[b], a, b):
            np.minimum.at(new, end, low)
        new = new[new]
        if (new == root).all():
            return nodes, nodes[root]
        root = new


#: Links a task holds at once while it contracts them.
HELD = 1 << 20


def _contracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that connect the same nodes, each from a node to the smallest id its task knows for it."""
    a = b = np.empty(0, np.int64)

    def stars() -> tuple[np.ndarray, np.ndarray]:
        nodes, roots = local_roots(a, b)
        return nodes[nodes != roots], roots[nodes != roots]

    waiting = 0
    for batch in batches:
        a, b = np.concatenate([a, batch["a"].to_numpy()]), np.concatenate([b, batch["b"].to_numpy()])
        waiting += len(batch)
        if waiting >= HELD:
            a, b = stars()
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])
            a, b, waiting = a[:0], b[:0], 0
    if waiting:
        a, b = stars()
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def components(links: DataFrame) -> DataFrame:
    """`node` and `root`, the smallest id connected with it, for links (a, b) of longs.

    Nodes that are their own root are left out. In each round every node
    hands its smallest neighbour to all its neighbours, until only stars are
    left. Before each round, every task contracts the links it reads, which
    shortens long chains to a few links. No link leaves Spark.
    """
    stage = table_stager(links.sparkSession, "components")

    def contract(links: DataFrame) -> DataFrame:
        return stage(links.mapInArrow(_contracted, "a long, b long"))

    edges, before = contract(links.where("a != b")), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        handed = both.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(lowest.select("a", "low"))
        edges = contract(stage(handed.where("a != b").distinct()))
