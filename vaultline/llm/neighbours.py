"""Approximate nearest neighbours with a forest of random-projection trees.

Each tree halves the vectors again and again at the middle of their projection on the line
between two of them. A query walks all trees at once: one priority queue holds the branches
of every tree that it hasn't taken yet, nearest to its own side first, and gives the leaves
in the order in which they are likeliest to hold neighbours. All vectors of those leaves
are then scored exactly, in two rounds: the first looks into the likeliest quarter of the leaves
and notes a score that enough vectors reach; the second returns only what reaches it too.

The trees are fitted to a bounded sample, on which the number of leaves to visit is also
set: the fewest that find the wanted share of true neighbours. Every vector is indexed.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultline.llm.steps import stored

TREES = 8


@dataclass(frozen=True)
class Forest:
    """``planes[tree, node]`` and ``middles[tree, node]``, nodes numbered from the root down.

    The children of node ``n`` are ``2n + 1`` and ``2n + 2``; nodes below ``depth`` splits
    are leaves. ``visits`` is the number of leaves that a query looks into.
    """

    planes: np.ndarray
    middles: np.ndarray
    depth: int
    visits: int

    @property
    def leaves(self) -> int:
        return self.planes.shape[0] << self.depth

    def leaves_of(self, x: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree, numbered over all trees."""
        out = np.empty((len(x), len(self.planes)), np.int64)
        for t, (planes, middles) in enumerate(zip(self.planes, self.middles, strict=True)):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (np.einsum("ij,ij->i", x, planes[node]) > middles[node])
            out[:, t] = node - ((1 << self.depth) - 1) + (t << self.depth)
        return out

    def search_order(self, x: np.ndarray, visits: int, sizes: np.ndarray | None = None, wanted: int = 0) -> list[list[int]]:
        """The leaves that each vector looks into, from one priority queue over all trees.

        There are ``visits`` of them, or more where they hold too few vectors: with ``sizes``, the
        vectors in each leaf, a search goes on until it has seen ``wanted`` different ones. Leaves
        of one tree share no vector, so one tree must hold them.
        """
        inner, trees = (1 << self.depth) - 1, len(self.planes)
        side = np.stack([x @ p[:inner].T - m[:inner] for p, m in zip(self.planes, self.middles, strict=True)], axis=1)
        held = [wanted] * self.leaves if sizes is None else sizes.tolist()
        out = []
        for margins in side.tolist():
            queue = [(-np.inf, t, 0) for t in range(trees)]
            found: list[int] = []
            seen = [0] * trees
            while queue and (len(found) < visits or max(seen) < wanted):
                far, t, node = heapq.heappop(queue)
                while node < inner:
                    margin = margins[t][node]
                    right = margin > 0
                    heapq.heappush(queue, (max(far, abs(margin)), t, 2 * node + 2 - right))
                    node = 2 * node + 1 + right
                found.append(node - inner + (t << self.depth))
                seen[t] += held[found[-1]]
            out.append(found)
        return out


def fit_forest(sample: np.ndarray, depth: int, neighbours: int, recall: float, seed: int = 3) -> Forest:
    """Trees of ``depth`` splits over ``sample``, and the visits that reach ``recall`` on it."""
    rng = np.random.default_rng(seed)
    inner = (1 << depth) - 1
    planes, middles = np.zeros((TREES, max(inner, 1), sample.shape[1])), np.zeros((TREES, max(inner, 1)))
    for t in range(TREES):
        inside = {0: np.arange(len(sample))}
        for node in range(inner):
            rows = inside.pop(node)
            if len(rows) > 1:
                a, b = sample[rng.choice(rows, 2, replace=False)]
                planes[t, node] = (a - b) / max(np.linalg.norm(a - b), 1e-12)
            at = sample[rows] @ planes[t, node]
            middles[t, node] = np.median(at) if len(rows) else 0.0
            inside[2 * node + 1], inside[2 * node + 2] = rows[at <= middles[t, node]], rows[at > middles[t, node]]
    forest = Forest(planes, middles, depth, TREES << depth)
    if depth == 0:
        return Forest(planes, middles, 0, 1)
    asked = rng.choice(len(sample), min(200, len(sample)), replace=False)
    scores = sample[asked] @ sample.T
    scores[np.arange(len(asked)), asked] = -np.inf
    near = np.argsort(-scores, axis=1)[:, :neighbours]
    place = np.empty((len(asked), forest.leaves), np.int64)
    order = np.array(forest.search_order(sample[asked], forest.leaves))
    np.put_along_axis(place, order, np.arange(forest.leaves)[None], axis=1)
    leaves = forest.leaves_of(sample)
    first = np.stack([place[i][leaves[near[i]]].min(axis=1) for i in range(len(asked))])
    visits = int(np.quantile(first, recall, method="higher")) + 1
    return Forest(planes, middles, depth, visits)


def _usable(vector: Column) -> Column:
    """Whether a vector has only finite components, not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.flatten().to_numpy(zero_copy_only=False), float).reshape(len(column), -1)


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    neighbours: int = 20,
    leaf_rows: int = 2048,
    sample_rows: int = 8000,
    recall: float = 0.95,
) -> DataFrame:
    """``query_id, rank, <id>, score``: the rows of largest inner product for each query row.

    ``is_query`` picks the queries among ``vectors``; each is held against all other rows.
    Ranks count from 1; of equal scores the smaller id comes first. Fewer rows come back
    only where there are fewer candidates. Vectors that are null, zero, or hold a null or a
    non-finite component take no part, nor do those of another length than most. Ids must
    be unique; other columns play no part.

    Equal vectors are searched once. Since ties go to smaller ids, only the smallest
    ``neighbours + 1`` ids of equal vectors can be in a result.
    """
    spark = vectors.sparkSession
    vector, wanted = F.col("vector"), neighbours + 1
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"), is_query.alias("asks"))
    rows = rows.filter(_usable(vector)).withColumns({"a": F.xxhash64(F.lit(1), vector), "b": F.xxhash64(F.lit(2), vector)})
    id_type = rows.schema["id"].dataType.simpleString()
    schema = f"query_id {id_type}, rank int, {id_column} {id_type}, score double"
    lengths = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").head(1)
    if not lengths:
        return spark.createDataFrame([], schema)
    rows = rows.filter(F.size("vector") == lengths[0]["size"])

    same = Window.partitionBy("a", "b").orderBy("id")
    smallest = rows.select("a", "b", "id", "vector").withColumn("turn", F.row_number().over(same)).filter(F.col("turn") <= wanted)
    distinct = smallest.groupBy("a", "b").agg(
        F.sort_array(F.collect_list("id")).alias("ids"), F.min(F.struct("id", "vector"))["vector"].alias("vector")
    )
    distinct = stored(distinct.withColumn("first", F.col("ids")[0]), "distinct-vectors")
    asking = rows.filter("asks").select("id", "a", "b").join(distinct.select("a", "b", "first"), ["a", "b"])
    asking = stored(asking.select("id", "first"), "queries")

    total = distinct.count()
    depth = int(np.clip(np.ceil(np.log2(max(total / leaf_rows, 1))), 0, np.log2(max(min(total, sample_rows) / 8, 1))))
    picked = F.pmod(F.xxhash64("first"), F.lit(1 << 30)) < int((1 << 30) * min(1.0, sample_rows / total))
    sample = distinct.filter(picked).select("first", "vector").toArrow().sort_by("first")
    if not len(sample):
        sample = distinct.select("first", "vector").limit(1).toArrow()
    forest = fit_forest(_matrix(sample["vector"].combine_chunks()), depth, neighbours, recall)

    def leaves(of: Callable[[np.ndarray], list[list[int]]]):
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                lists = pa.array(of(_matrix(batch.column(1))), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), lists], ["first", "vector", "leaves"])

        return find

    kinds = f"first {id_type}, vector {rows.schema['vector'].dataType.simpleString()}, leaves array<long>"
    points = distinct.select("first", "vector")
    placed = stored(points.mapInArrow(leaves(lambda x: forest.leaves_of(x).tolist()), kinds), "placed-vectors")
    # One number per leaf, of which there are at most as many as the sample has rows.
    sizes = np.zeros(forest.leaves, np.int64)
    for row in placed.select(F.explode("leaves").alias("leaf")).groupBy("leaf").count().collect():
        sizes[row["leaf"]] = row["count"]
    questions = points.join(asking.select("first").distinct(), "first", "left_semi")
    search = leaves(lambda x: forest.search_order(x, forest.visits, sizes, wanted))
    questions = stored(questions.mapInArrow(search, kinds), "searches")
    # Leaves that outgrow one task are dealt over blocks, and so are the queries that visit them.
    blocks = max(1, -(-total * TREES // (forest.leaves * 4 * leaf_rows)))
    groups = max(1, -(-asking.count() * forest.visits // (forest.leaves * 4 * leaf_rows)))

    def dealt(table: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        return table.withColumns(
            {"leaf": F.explode("leaves"), own: F.pmod(F.xxhash64("first", F.lit(5)), F.lit(count))}
        ).drop("leaves").withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)).cast("array<long>")))

    key = ["leaf", "block", "group"]

    def best_of(asked: DataFrame, most: int) -> DataFrame:
        """The ``most`` nearest vectors of each leaf for each query in ``asked`` that reach its score ``least``."""

        def score(found: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
            parts = [pd.DataFrame({"query": [], "first": [], "score": []})]
            found = found.sort_values("first")
            ids = found["first"].to_numpy()
            x = np.array(found["vector"].tolist(), float)
            for at in range(0, len(asked) if len(found) else 0, 512):
                some = asked.iloc[at : at + 512]
                y = np.array(some["vector"].tolist(), float)
                best = np.argsort(-(y @ x.T), axis=1, kind="stable")[:, :most]
                row, column = np.repeat(np.arange(len(y)), best.shape[1]), best.ravel()
                # The product above may round by the shape of its blocks; this sum never does.
                scores = (y[row] * x[column]).sum(axis=1)
                near = scores >= some["least"].to_numpy()[row]
                rows = {"query": some["first"].to_numpy()[row], "first": ids[column], "score": scores}
                parts.append(pd.DataFrame({name: values[near] for name, values in rows.items()}))
            return pd.concat(parts[1:] or parts)

        members = dealt(placed, "block", blocks, "group", groups)
        visitors = dealt(asked, "group", groups, "block", blocks)
        found = members.groupBy(*key).cogroup(visitors.groupBy(*key))
        return found.applyInPandas(score, f"query {id_type}, first {id_type}, score double")

    early = max(1, -(-forest.visits // 4))
    some = min(wanted, 1 + -(-2 * wanted // early))
    lowest = F.lit(float("-inf"))
    opening = questions.withColumns({"leaves": F.slice("leaves", 1, early), "least": lowest})
    opened = stored(best_of(opening, some).groupBy("query", "first").agg(F.max("score").alias("score")), "first-round")
    # The lowest of enough scores that different vectors reach: nothing below it can be in the result.
    ranked = Window.partitionBy("query").orderBy(F.desc("score"))
    reached = opened.withColumn("turn", F.row_number().over(ranked)).filter(F.col("turn") == wanted)
    reached = reached.select(F.col("query").alias("first"), F.col("score").alias("reached"))
    # Every leaf is looked into again with the known score, since the first round took few of each.
    closing = questions.join(reached, "first", "left").withColumn("least", F.coalesce("reached", lowest)).drop("reached")
    scored = best_of(closing, wanted).groupBy("query", "first").agg(F.max("score").alias("score"))
    nearest = Window.partitionBy("query").orderBy(F.desc("score"), "first")
    top = stored(scored.withColumn("turn", F.row_number().over(nearest)).filter(F.col("turn") <= wanted), "nearest-vectors")
    # Per distinct query vector: the ids of its nearest vectors, one more than wanted since the
    # query itself may be among them.
    lists = (
        top.join(distinct.select("first", "ids"), "first")
        .select("query", F.explode("ids").alias("id"), "score")
        .groupBy("query")
        .agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("order"), "id", "score"))).alias("near"))
        .select(F.col("query").alias("first"), F.slice("near", 1, wanted).alias("near"))
    )
    lists = stored(lists, "neighbour-lists")
    others = F.slice(F.filter("near", lambda n: n["id"] != F.col("query_id")), 1, neighbours)
    return (
        asking.select(F.col("id").alias("query_id"), "first")
        .join(lists, "first")
        .select("query_id", F.posexplode(others).alias("place", "n"))
        .select("query_id", (F.col("place") + 1).alias("rank"), F.col("n.id").alias(id_column), F.col("n.score").alias("score"))
    )
