"""Nearest vectors by inner product with collision-counting hashing.

Each vector is hashed by its coordinates along random directions, and for each direction the index
keeps the vectors sorted. A query opens a window around its own coordinate in every direction. A
vector that falls into enough windows is a candidate, and its inner product is computed. While better
vectors may lie outside the windows, all of them widen (virtual rehashing): only index positions move.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riverbed.llm.storage import saved
from riverbed.llm.vectors import packed, usable_vectors

SHARD_ROWS = 16_384
QUERY_ROWS = 512
PACKS_TOGETHER = 64
DIRECTIONS = 65


def directions(length: int, seed: int = 5) -> np.ndarray:
    """Random orthogonal directions, as columns, for vectors of `length` with one coordinate more."""
    random = np.random.default_rng(seed).standard_normal((length + 1, length + 1))
    return np.linalg.qr(random)[0][:, :DIRECTIONS]


def lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors of length 1 whose distance to a query falls as their inner product with it rises.

    Scaled by the longest vector, they get one more coordinate that fills their length up to 1.
    """
    scaled = vectors / longest
    return np.hstack([scaled, np.sqrt(np.maximum(0, 1 - (scaled ** 2).sum(axis=1)))[:, None]])


def reach(collisions: float, certainty: float, count: int) -> float:
    """How wide a window must be to hold a vector at distance 1 in `collisions` of `count` directions.

    Coordinates of a difference vector are nearly normal. `certainty` adds that many standard deviations
    to the expected number of collisions. In units of 1 / sqrt(dimensions).
    """
    within = min(0.999, collisions + certainty * math.sqrt(collisions * (1 - collisions) / count))
    return NormalDist().inv_cdf((1 + within) / 2)


def nearest(vectors: np.ndarray, ids: np.ndarray, order: np.ndarray, values: np.ndarray, longest: float,
            queries: np.ndarray, query_ids: np.ndarray, k: int, collisions: float, certainty: float, growth: float):
    """(query id, vector id, score) of the k best candidates of each query in one shard of the index.

    `values` holds the sorted coordinates of each direction and `order` the rows they belong to. A vector
    is a candidate if it collides with the query in `collisions` of all directions. Windows widen until
    a vector as near as the k-th best candidate would be one itself.
    """
    lengths = np.linalg.norm(queries, axis=1)
    at = np.hstack([queries / lengths[:, None], np.zeros((len(queries), 1))]) @ directions(queries.shape[1])
    needed, enough = math.ceil(collisions * len(order)), min(len(ids), k + 1)
    unit = 1 / math.sqrt(queries.shape[1] + 1)
    far = reach(collisions, certainty, len(order)) * unit
    order, levels, found = order.astype(np.intp), {}, []

    def bounds(level: int) -> tuple[np.ndarray, np.ndarray]:
        """Where the windows of all queries begin and end in each direction, at a level of widening."""
        if level not in levels:
            width = unit * growth ** level
            levels[level] = tuple(np.stack([np.searchsorted(row, at[:, i] + side * width) for i, row in enumerate(values)], axis=1)
                                  .tolist() for side in (-1, 1))
        return levels[level]

    level = 4
    for q in range(len(queries)):
        # Most queries end at a similar width, so begin just below that of the one before.
        level = max(0, level - 1)
        while True:
            # Windows hold most vectors, so those left and right of them are counted: each misses one collision.
            left, right = (side[q] for side in bounds(level))
            outside = [row[:a] for row, a in zip(order, left)] + [row[b:] for row, b in zip(order, right)]
            misses = np.bincount(np.concatenate(outside), minlength=len(ids))
            rows = np.flatnonzero(misses <= len(order) - needed)
            if len(rows) < enough:
                level += 1
                continue
            scores = vectors[rows] @ queries[q]
            distance = math.sqrt(max(0, 2 - 2 * np.partition(scores, -enough)[-enough] / (longest * lengths[q])))
            if len(rows) == len(ids) or unit * growth ** level >= far * distance:
                break
            level = max(level + 1, math.ceil(math.log(far * distance / unit, growth)))
        kept = ids[rows] != query_ids[q]
        rows, scores = rows[kept], scores[kept]
        if len(rows) > k:  # equal vectors may differ in the last bits here, so keep a margin
            least = np.partition(scores, len(scores) - k)[-k]
            rows = rows[scores >= least - 1e-9 * (1 + abs(least))]
        exact = (vectors[rows] * queries[q]).sum(axis=1)
        best = np.lexsort((ids[rows], -exact))[:k]
        found.append((np.full(len(best), query_ids[q]), ids[rows][best], exact[best]))
    return [np.concatenate(column) for column in zip(*found)] if found else [np.empty(0)] * 3


def build_index(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """The written index of all usable vectors: one row per vector length and shard of about 16,000 vectors."""
    vectors = usable_vectors(df, id_col, vector_col)
    count, longest = vectors.agg(F.count("*"), F.max(F.sqrt(F.aggregate(
        "vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)))).first()
    shards = max(1, math.ceil(count / SHARD_ROWS))
    longest = float(longest or 1.0)

    def with_sorted_coordinates(block: pd.DataFrame) -> pd.DataFrame:
        vectors = np.asarray(block["vectors"][0], float).reshape(len(block["ids"][0]), -1)
        along = (lifted(vectors, longest) @ directions(vectors.shape[1])).T
        order = np.argsort(along, axis=1, kind="stable")
        return block.assign(order=[order.ravel().astype(np.int32)],
                            values=[np.take_along_axis(along, order, axis=1).ravel()], longest=longest)

    shard = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")
    blocks = packed(vectors.withColumn("length", F.size("vector")).withColumn("shard", shard), "length", "shard")
    columns = ", ".join(f"{name} {kind}" for name, kind in blocks.dtypes)
    # Each block is a group, so a worker holds one at a time however many its task has.
    return saved(blocks.groupBy("length", "shard").applyInPandas(
        with_sorted_coordinates, f"{columns}, order array<int>, values array<double>, longest double"))


def search(index: DataFrame, queries: DataFrame, id_col: str, vector_col: str, k: int = 20,
           collisions: float = 0.92, certainty: float = 0.65, growth: float = 1.15) -> DataFrame:
    """The k nearest indexed vectors of each query: (query_id, rank, vec_id, score).

    The score is the inner product in double precision; the largest come first, ties to the smaller
    vec_id. A query never finds its own id; with k vectors or fewer in the index it finds all others.
    Null and zero vectors and those with null or non-finite components are left out on both sides. A query
    only finds vectors of its own length. An empty index or no query gives an empty result. A repeated
    row of the index is found as often as it is there.

    Every pack of queries goes once to every shard, and a window over the shards' best gives the result.
    A task takes one shard and up to ``PACKS_TOGETHER`` packs, so its memory doesn't grow with the tables
    and a shard isn't sent again for each pack.
    """
    shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    queries = usable_vectors(queries, id_col, vector_col).withColumn("length", F.size("vector"))
    packs = max(1, math.ceil(queries.count() / QUERY_ROWS))
    cores = index.sparkSession.sparkContext.defaultParallelism
    parts = max(math.ceil(packs / PACKS_TOGETHER), min(packs, math.ceil(2 * cores / shards)))
    asked = (packed(queries.withColumn("pack", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(packs)).cast("int")), "length", "pack")
             .select("length", (F.col("pack") % parts).alias("part"), F.col("ids").alias("query_ids"),
                     F.col("vectors").alias("queries"), F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard")))
    blocks = index.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))

    def best(block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        for row in block.itertuples():
            stored = np.asarray(row.vectors, float).reshape(len(row.ids), -1)
            order, values = (np.reshape(column, (-1, len(row.ids))) for column in (row.order, row.values))
            for pack in asked.itertuples():
                wanted = np.asarray(pack.queries, float).reshape(len(pack.query_ids), -1)
                found.append(nearest(stored, row.ids, order, values, row.longest, wanted, pack.query_ids, k,
                                     collisions, certainty, growth))
        columns = [np.concatenate(column) for column in zip(*found)] if found else [[]] * 3
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns)))

    keys, tasks = ["length", "shard", "part"], 2 * shards * parts
    met = (blocks.repartition(tasks, *keys).groupBy(*keys).cogroup(asked.repartition(tasks, *keys).groupBy(*keys))
           .applyInPandas(best, "query_id bigint, vec_id bigint, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
