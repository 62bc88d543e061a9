"""Nearest neighbours through learnt partitions.

A bounded sample of the vectors gives a graph of neighbours, which is cut into equally large parts with
few links between them.  A small classifier learns which part a vector's neighbours lie in.  It then
puts every vector into its likeliest part and sends every query to the few parts that
are likely to hold its neighbours, where all vectors are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import prepare, run_dir
from .corpus import read_corpus

#: Vectors, or queries, of one part that a task compares at once.
BLOCK = 4096


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def neighbour_graph(units: np.ndarray, degree: int) -> np.ndarray:
    """The nearest others of each vector, by row."""
    near = np.empty((len(units), degree), np.int64)
    for k in range(0, len(units), 1024):
        close = units[k : k + 1024] @ units.T
        close[np.arange(len(close)), np.arange(k, k + len(close))] = -2
        near[k : k + 1024] = np.argpartition(-close, degree - 1, axis=1)[:, :degree]
    return near


def _fill(liking: np.ndarray, room: int) -> np.ndarray:
    """Give each row a column that it likes, and no column over ``room`` rows."""
    part, free = np.full(len(liking), -1), np.full(liking.shape[1], room)
    while (part < 0).any():
        rows = np.flatnonzero(part < 0)
        open_ = np.where(free > 0, liking[rows], -np.inf)
        best = open_.argmax(1)
        for p in np.unique(best):
            mine = rows[best == p]
            mine = mine[np.argsort(-liking[mine, p], kind="stable")[: free[p]]]
            part[mine] = p
            free[p] -= len(mine)
    return part


def cut_graph(units: np.ndarray, near: np.ndarray, parts: int, rounds: int = 12) -> np.ndarray:
    """Equally large parts in which most neighbours are together: all move at once to where theirs are."""
    room = -(-len(units) // parts)
    seeds = [0]
    while len(seeds) < parts:  # far from each other
        seeds.append(int((units @ units[seeds].T).max(1).argmin()))
    part = _fill(units @ units[seeds].T, room)
    for _ in range(rounds):
        votes = np.stack([(part[near] == p).sum(1) for p in range(parts)], 1).astype(float)
        centres = np.stack([units[part == p].mean(0) for p in range(parts)])
        part = _fill(votes + units @ centres.T, room)
    return part


def train_router(vectors: np.ndarray, parts: int, degree: int = 10, steps: int = 200) -> np.ndarray:
    """Weights of a softmax classifier from a vector's direction to the part of its neighbours."""
    units = _unit(vectors.astype(np.float64))
    if parts == 1 or len(units) <= degree:
        return np.zeros((units.shape[1] + 1, 1))
    near = neighbour_graph(units, degree)
    part = cut_graph(units, near, parts)
    wanted = np.stack([(part[near] == p).mean(1) for p in range(parts)], 1)
    inputs = np.hstack([units * np.sqrt(units.shape[1]), np.ones((len(units), 1))])
    weights, speed = np.zeros((inputs.shape[1], parts)), 0.0
    for _ in range(steps):
        slope = inputs.T @ (_chances(inputs @ weights) - wanted) / len(units) + 1e-4 * weights
        speed = 0.9 * speed - 0.5 * slope
        weights = weights + speed
    return weights


def _chances(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(1, keepdims=True))
    return scores / scores.sum(1, keepdims=True)


def _parts(weights: np.ndarray, mass: float) -> Column:
    """The likeliest parts of the column ``embedding``, until they hold ``mass`` of the probability."""

    def route(vectors: pa.Array) -> pa.Array:
        if not len(vectors):
            return pa.array([], pa.list_(pa.int32()))
        units = _unit(vectors.flatten().to_numpy().reshape(len(vectors), -1))
        chances = _chances(np.hstack([units * np.sqrt(units.shape[1]), np.ones((len(units), 1))]) @ weights)
        order = np.argsort(-chances, axis=1, kind="stable")
        ranked = np.take_along_axis(chances, order, 1)
        many = np.maximum(1, (np.cumsum(ranked, 1) - ranked < mass).sum(1))
        return pa.array([row[:n] for row, n in zip(order.astype(np.int32), many)], pa.list_(pa.int32()))

    return F.arrow_udf(route, "array<int>").asNondeterministic()("embedding")


def _best(count: int):
    """The nearest vectors of each query in one cell; equal cosines go by vec_id."""

    def best(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        found: list[tuple[int, int, float]] = []
        if len(queries) and len(vectors):
            q, v = (np.stack(t["embedding"].to_numpy()) for t in (queries, vectors))
            q_size, v_size = (np.sqrt((x * x).sum(1)) for x in (q, v))
            ids, keys, keep = vectors["vec_id"].to_numpy(), queries["query"].to_pylist(), min(count, len(v))
            for k in range(0, len(q), 256):
                rough = (q[k : k + 256] @ v.T) / v_size / q_size[k : k + 256, None]
                last = np.partition(rough, -keep, axis=1)[:, -keep]
                for row, (near, limit) in enumerate(zip(rough, last), k):
                    some = np.flatnonzero(near >= limit - 1e-9)
                    exact = (v[some] * q[row]).sum(1) / (v_size[some] * q_size[row])  # the same for equal vectors
                    first = np.lexsort((ids[some], -exact))[:keep]
                    found += zip([keys[row]] * len(first), ids[some][first].tolist(), exact[first].tolist())
        columns = zip(*found) if found else ([], [], [])
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], ["query", "vec_id", "score"])

    return best


def _usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a finite vector other than zero, of the commonest length (the longer of equally common ones)."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    good = (vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
            .filter(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)))
    size = good.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return good.filter(F.size("embedding") == (size["size"] if size else 0))


def nearest_neighbours(vectors: DataFrame, queries: Column, count: int = 5, sample: int = 8192, per_part: int = 4096,
                       mass: float = 0.97) -> DataFrame:
    """The ``count`` nearest other rows by cosine of each row of ``vectors`` (vec_id, embedding) that ``queries`` selects.

    Returns query_id, rank from 1, vec_id and score; equal scores go by vec_id.  Vectors that are null, zero, not
    finite, or of another length than most take no part.  The partitions are learnt from about ``sample``
    vectors; there is one for each ``per_part`` vectors, but no more than the sample can describe (one
    for 64), and a single one compares everything.  Every vector is indexed.

    Equal vectors are looked up once, and only the ``count`` + 1 smallest ids of equal vectors can be
    among the nearest, so a very common vector costs no more than others.  Rows that repeat a vec_id are one.
    """
    spark, path = vectors.sparkSession, run_dir(vectors.sparkSession, "neighbours")
    good = _usable(vectors).dropDuplicates(["vec_id"])
    ranked = Window.partitionBy("embedding").orderBy("vec_id")
    good.withColumn("nth", F.row_number().over(ranked)).filter(F.col("nth") <= count + 1).write.parquet(f"{path}/vectors")
    index = spark.read.parquet(f"{path}/vectors")
    total = index.filter("nth = 1").count()
    parts = max(1, min(total // per_part, sample // 64))
    chosen = index.filter((F.col("nth") == 1) & (F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < (1 << 30) * min(1.0, sample / max(1, total))))
    weights = np.zeros((1, 1))
    if parts > 1:
        weights = train_router(np.stack(chosen.select("embedding").toArrow()["embedding"].to_numpy()), parts)

    everywhere = F.array(F.lit(0))
    placed = index.withColumn("part", (_parts(weights, 0.0) if parts > 1 else everywhere)[0])
    asked = good.filter(queries).withColumn("query", F.xxhash64("embedding"))
    different = asked.dropDuplicates(["query"]).select("query", "embedding")
    routed = different.withColumn("part", F.explode(_parts(weights, mass) if parts > 1 else everywhere))
    placed.write.parquet(f"{path}/placed")
    routed.write.parquet(f"{path}/routed")
    placed, routed = spark.read.parquet(f"{path}/placed"), spark.read.parquet(f"{path}/routed")

    def blocks(rows: DataFrame) -> Column:
        """How many blocks the rows of each part make."""
        sizes = {r.part: -(-r["count"] // BLOCK) for r in rows.groupBy("part").count().collect()}
        return F.coalesce(F.element_at(F.create_map(*(F.lit(x) for pair in sizes.items() for x in pair)), F.col("part")), F.lit(1)) \
            if sizes else F.lit(1)

    of_vectors, of_queries = blocks(placed), blocks(routed)
    cells = [
        routed.withColumn("q", F.pmod("query", of_queries)).withColumn("v", F.explode(F.sequence(F.lit(0), of_vectors - 1))),
        placed.withColumn("v", F.pmod(F.xxhash64("vec_id"), of_vectors)).withColumn("q", F.explode(F.sequence(F.lit(0), of_queries - 1))),
    ]
    grouped = [c.withColumns({"q": F.col("q").cast("long"), "v": F.col("v").cast("long")}).groupBy("part", "q", "v") for c in cells]
    found = grouped[0].cogroup(grouped[1]).applyInArrow(_best(count + 1), "query long, vec_id long, score double")
    by_score = [F.desc("score"), F.col("vec_id")]
    top = found.withColumn("nth", F.row_number().over(Window.partitionBy("query").orderBy(*by_score))).filter(F.col("nth") <= count + 1)
    answers = (asked.select(F.col("vec_id").alias("query_id"), "query").join(top.drop("nth"), "query").filter("vec_id <> query_id")
               .withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*by_score))))
    return answers.filter(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def run_nearest_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector."""
    return nearest_neighbours(read_corpus(prepare(spark), root, "embeddings"), F.col("vec_id") % 50 == 0)
