"""Nearest vectors by a forest of random-projection trees.

The trees are grown on a bounded sample; every vector is then filed under one leaf
of each tree.  A query walks all trees through one priority queue, nearest leaves
first, and the vectors of the visited leaves are ranked by their exact cosine.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import stored

FILED = "vec_id long, vector array<double>, cell int, leaf int"
ASKED = "query_id long, vector array<double>, cell int, part int, share int, leaves array<int>"
CELL = 16  # neighbouring leaves that are searched by one task at once


@dataclass
class Forest:
    """Complete binary trees; node n has children 2n + 1 and 2n + 2."""

    planes: np.ndarray  # tree, node, component
    middle: np.ndarray  # tree, node
    depth: int

    @property
    def leaves(self) -> int:
        return 1 << self.depth

    def leaf(self, vectors: np.ndarray) -> np.ndarray:
        """The number of each vector's leaf in each tree, counted over all trees."""
        found = []
        for tree, (planes, middle) in enumerate(zip(self.planes, self.middle)):
            node = np.zeros(len(vectors), int)
            for _ in range(self.depth):
                node = 2 * node + 1 + (np.einsum("ij,ij->i", vectors, planes[node]) > middle[node])
            found.append(node - (self.leaves - 1) + tree * self.leaves)
        return np.stack(found, axis=1)

    def nearest_leaves(self, vector: np.ndarray, count: int) -> list[int]:
        """The ``count`` leaves of all trees with the smallest squared distance
        to the planes that part them from ``vector``."""
        sides = (self.planes @ vector - self.middle).tolist()
        queue, found = [(0.0, tree, 0) for tree in range(len(sides))], []
        while queue and len(found) < count:
            far, tree, node = heapq.heappop(queue)
            while node < self.leaves - 1:
                side = sides[tree][node]
                right = side > 0
                heapq.heappush(queue, (far + side * side, tree, 2 * node + 1 + (not right)))
                node = 2 * node + 1 + right
            found.append(node - (self.leaves - 1) + tree * self.leaves)
        return found


def grow(sample: np.ndarray, trees: int, depth: int, seed: int) -> Forest:
    """Each plane stands between two random vectors of its node, at the median."""
    rng, nodes = np.random.default_rng(seed), (1 << depth) - 1
    planes, middle = np.zeros((trees, nodes, sample.shape[1])), np.zeros((trees, nodes))
    for tree in range(trees):
        rows = {0: np.arange(len(sample))}
        for node in range(nodes):
            own = rows.pop(node)
            plane = np.subtract(*sample[rng.choice(own, 2, replace=False)]) if len(own) > 1 else np.zeros(sample.shape[1])
            if not plane.any():
                plane = rng.normal(size=sample.shape[1])
            planes[tree, node] = plane / np.linalg.norm(plane)
            along = sample[own] @ planes[tree, node]
            middle[tree, node] = np.median(along) if len(own) else 0
            right = along > middle[tree, node]
            rows[2 * node + 1], rows[2 * node + 2] = own[~right], own[right]
    return Forest(planes, middle, depth)


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def best(rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The first ``k`` of each query: largest score, then smallest vec_id."""
    rows = rows.drop_duplicates(["query_id", "vec_id"]).sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return rows.groupby("query_id").head(k)


def search_cell(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best of one cell's vectors for each query that visits it."""
    out = [pd.DataFrame({"query_id": np.zeros(0, int), "vec_id": np.zeros(0, int), "score": np.zeros(0)})]
    by_leaf = dict(tuple(rows.groupby("leaf"))) if len(rows) else {}
    for leaf, asking in queries.explode("leaves").groupby("leaves") if by_leaf else ():
        if leaf not in by_leaf:
            continue
        ids, vectors = by_leaf[leaf]["vec_id"].to_numpy(), np.stack(by_leaf[leaf]["vector"])
        length = np.sqrt((vectors * vectors).sum(axis=1))
        for at in range(0, len(asking), 256):
            part = asking.iloc[at:at + 256]
            own, wanted = part["query_id"].to_numpy(), np.stack(part["vector"])
            norm = np.sqrt((wanted * wanted).sum(axis=1))
            near = (wanted @ vectors.T) / norm[:, None] / length
            near[own[:, None] == ids] = -9
            least = np.partition(near, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(own), -2.0)
            # Summed one way for every pair, so that equal vectors get equal scores.
            q, v = np.nonzero(near >= np.maximum(least, -2)[:, None] - 1e-9)
            score = (wanted[q] * vectors[v]).sum(axis=1) / (norm[q] * length[v])
            out.append(best(pd.DataFrame({"query_id": own[q], "vec_id": ids[v], "score": score}), k))
    return best(pd.concat(out), k)


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, trees: int = 4, reach: float = 4.5, leaf_rows: int = 50,
            sample_rows: int = 20000, part_rows: int = 8192, part_queries: int = 50000, seed: int = 5) -> DataFrame:
    """query_id, rank, vec_id and score (cosine) of the ``k`` nearest vectors
    found for each row of ``vectors`` (vec_id, embedding) with ``is_query``.

    The forest is grown on at most ``sample_rows`` vectors, picked by a hash of
    the id.  Of n vectors, a query is compared with about ``reach * n ** 0.8``, which keeps
    the recall of random vectors alike at every size.  Vectors that are null, zero, of another length than most, or hold null or non-finite components take no part.  Equal scores go to the smaller vec_id; rows with the
    same vec_id count as one vector.  Crowded leaves are split over several tasks, and so are
    the queries that visit them.
    """
    spark = vectors.sparkSession
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.where(F.col("vec_id").isNotNull()).withColumn("asks", F.coalesce(is_query, F.lit(False)))
            .select("vec_id", F.col("embedding").cast("array<double>").alias("vector"), "asks")
            .where(F.col("vector").isNotNull() & finite & F.exists("vector", lambda x: x != 0)))
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).toPandas()
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size = int(sample["vector"].map(len).mode()[0])
    rows = rows.where(F.size("vector") == size)
    known = unit(np.stack(sample["vector"][sample["vector"].map(len) == size]))
    total, queries = rows.agg(F.count("*"), F.count_if("asks")).first()
    depth = int(np.ceil(np.log2(max(1, min(total / leaf_rows, len(known) / 32)))))
    forest = grow(known, trees, depth, seed)

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                leaf = forest.leaf(unit(np.stack(batch["vector"])))
                for tree in range(trees):
                    yield batch[["vec_id", "vector"]].assign(cell=leaf[:, tree] // CELL, leaf=leaf[:, tree])

    filed = stored(rows.mapInPandas(file, FILED), "filed-vectors")
    # One row for each cell of the forest, whose size the sample bounds.
    sizes = filed.groupBy("cell").agg(F.ceil(F.count("*") / part_rows).cast("int").alias("parts")).toPandas()
    parts = dict(zip(sizes["cell"], sizes["parts"]))
    visits = max(1, round(min(1, reach * total ** -0.2 / trees) * trees * forest.leaves)) if total else 1

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for query_id, vector in zip(batch["vec_id"], batch["vector"]):
                leaves = np.sort(forest.nearest_leaves(vector / np.linalg.norm(vector), visits))
                cells, at = np.unique(leaves // CELL, return_index=True)
                out += [(query_id, vector, cell, part, query_id % shares.get(cell, 1), own)
                        for cell, own in zip(cells, np.split(leaves, at[1:])) for part in range(parts.get(cell, 0))]
            yield pd.DataFrame(out, columns=["query_id", "vector", "cell", "part", "share", "leaves"])

    shares: dict[int, int] = {}  # over how many tasks the queries of a cell are spread, where one isn't enough
    asked = rows.where("asks").mapInPandas(ask, ASKED)
    if queries > part_queries:
        crowds = asked.where("part = 0").groupBy("cell").count().toPandas()  # one row for each cell
        shares = dict(zip(crowds["cell"], -(-crowds["count"] // part_queries)))
        asked = rows.where("asks").mapInPandas(ask, ASKED)
    sizes["shares"] = [int(shares.get(cell, 1)) for cell in sizes["cell"]]
    filed = filed.join(F.broadcast(spark.createDataFrame(sizes, "cell int, parts int, shares int")), "cell").select(
        "vec_id", "vector", "cell", "leaf", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int").alias("part"),
        F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"))
    place = ["cell", "part", "share"]
    found = (asked.groupBy(*place).cogroup(filed.groupBy(*place))
             .applyInPandas(lambda q, v: search_cell(q, v, k), "query_id long, vec_id long, score double"))
    ranked = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).groupBy("query_id").agg(
        F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("far"), "vec_id"))), 1, k).alias("near"))
    return ranked.select("query_id", F.posexplode("near").alias("at", "near")).select(
        "query_id", (F.col("at") + 1).alias("rank"), F.col("near.vec_id").alias("vec_id"), (-F.col("near.far")).alias("score"))
