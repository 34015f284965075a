"""Near-duplicate vectors by iterative quantisation and multi-index Hamming tables.

Vectors become 64-bit codes whose bits are balanced by a learnt rotation, so that the angle between
two vectors shows in the number of differing bits. Tables on quarters of the code retrieve pairs with
few differing bits, and the original vectors decide.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbed.llm.links import components_by_keys
from riverbed.llm.storage import saved
from riverbed.llm.vectors import usable_vectors

BITS, TABLES = 64, 4
CHUNK = BITS // TABLES
PACK_ROWS = 2048


def learn_rotation(vectors: np.ndarray, rounds: int = 30, seed: int = 3) -> np.ndarray:
    """A matrix from vectors of length 1 to 64 numbers whose signs are the code.

    The vectors are turned to their principal axes (repeated if there are fewer than 64), then a
    rotation is refined so that the turned vectors lie close to the corners that their signs name.
    """
    length = vectors.shape[1]
    axes = np.linalg.eigh(vectors.T @ vectors)[1][:, ::-1] if len(vectors) else np.eye(length)
    random = np.random.default_rng(seed)
    parts = []
    for start in range(0, BITS, length):
        rotation = np.linalg.qr(random.standard_normal((length, length)))[0]
        turned = vectors @ axes
        for _ in range(rounds if len(vectors) else 0):
            left, _, right = np.linalg.svd(np.sign(turned @ rotation).T @ turned)
            rotation = (left @ right).T
        parts.append((axes @ rotation)[:, :BITS - start])
    return np.hstack(parts)


def by_length(vectors: pd.Series):
    """(places, matrix) of the vectors of each length in a batch."""
    lengths = vectors.str.len().to_numpy()
    for length in np.unique(lengths):
        places = np.flatnonzero(lengths == length)
        yield places, np.stack(vectors.iloc[places].to_list()).astype(float)


def codes(projections: dict[int, np.ndarray], vector: Column) -> Column:
    """The 64-bit code of a vector column, as bigint. `projections` has one for each learnt length;
    vectors of another length get a random one."""
    @F.pandas_udf("bigint")
    def bits(vectors: pd.Series) -> pd.Series:
        result = np.zeros(len(vectors), "int64")
        for places, matrix in by_length(vectors):
            length = matrix.shape[1]
            if length not in projections:
                projections[length] = learn_rotation(np.empty((0, length)))
            result[places] = np.packbits(matrix @ projections[length] > 0, axis=1).view(">i8")[:, 0]
        return pd.Series(result)

    return bits(vector)


def table_keys(code: Column, length: Column) -> Column:
    """Keys of a code: each quarter as it is and with one bit changed, and the length of its vector.

    Two codes of the same length share a key if they differ by two bits or fewer in some quarter.
    """
    def quarter(table: int) -> Column:
        chunk = F.shiftrightunsigned(code, table * CHUNK).bitwiseAND((1 << CHUNK) - 1)
        return F.transform(F.array(*[F.lit(flip) for flip in [0, *(1 << i for i in range(CHUNK))]]),
                           lambda flip: chunk.bitwiseXOR(flip) + F.lit(table << CHUNK) + length.cast("bigint") * (TABLES << CHUNK))

    return F.flatten(F.array(*map(quarter, range(TABLES))))


def cosine(left: Column, right: Column) -> Column:
    """Cosine of two vector columns in double precision."""
    @F.pandas_udf("double")
    def cosines(left: pd.Series, right: pd.Series) -> pd.Series:
        result = np.zeros(len(left))
        for places, a in by_length(left):
            b = np.stack(right.iloc[places].to_list()).astype(float)
            result[places] = (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))
        return pd.Series(result)

    return cosines(left, right)


def count_links(members: DataFrame, threshold: float) -> DataFrame:
    """(id, linked): copies of all vectors of the same component within `threshold`, its own included.

    `members` has component, id, vector and copies. A component is cut into packs of about 2,000
    vectors; pairs of packs are compared as matrix products, so a large one spreads over many tasks
    and no pairs are written out.
    """
    @F.pandas_udf("array<bigint>")
    def linked(left: pd.Series, right: pd.Series, copies: pd.Series) -> pd.Series:
        def unit(flat, rows):
            vectors = np.asarray(flat, float).reshape(rows, -1)
            return vectors / np.linalg.norm(vectors, axis=1)[:, None]
        results = []
        for a, b, n in zip(left, right, copies):
            stored = unit(b, len(n))
            wanted = unit(a, len(a) // stored.shape[1])
            results.append((wanted @ stored.T >= threshold) @ np.asarray(n, np.int64))
        return pd.Series(results)

    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / PACK_ROWS).alias("packs"))
    packs = (members.join(sizes, "component")
             .groupBy("component", F.pmod(F.xxhash64("id"), "packs").alias("pack"))
             .agg(F.collect_list(F.struct("id", "vector", "copies")).alias("rows"))
             .select("component", F.col("rows.id").alias("ids"), F.flatten("rows.vector").alias("vectors"),
                     F.col("rows.copies").alias("copies")))
    packs = saved(packs)
    pairs = packs.alias("x").join(packs.alias("y"), "component")
    return (pairs.select(F.inline(F.arrays_zip(
                F.col("x.ids").alias("id"),
                linked("x.vectors", "y.vectors", "y.copies").alias("linked"))))
            .toDF("id", "linked").groupBy("id").agg(F.sum("linked").alias("linked")))


def near_duplicates(df: DataFrame, id_col: str, vector_col: str, threshold: float = 0.9,
                    most_bits: int = 18, sample: int = 20_000) -> DataFrame:
    """One row per vector: (id, n_links, component_id, kept).

    Two vectors are linked if their cosine is `threshold` or more. n_links counts the other vectors
    linked to a vector, component_id is the smallest id that links reach, and `kept` marks that one.
    Pairs are retrieved if their codes share a table key and differ by `most_bits` or fewer; at a
    cosine of 0.9 that finds about 97 in 100 pairs, of closer ones nearly all. The rotation is learnt
    on about `sample` vectors; every vector is coded.

    Equal vectors are compared once, and only vectors of the same length with each other. Vectors that are
    null, zero, or hold null or non-finite components have no links, as have all in an empty table. A
    repeated id counts as one more vector.
    """
    vectors = usable_vectors(df, id_col, vector_col)
    distinct = saved(vectors.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    share = min(1.0, sample / max(1, distinct.count()))
    learning = distinct.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int(share * (1 << 20))).select("vector")
    learnt: dict[int, list] = {}
    for row in learning.collect():
        learnt.setdefault(len(row["vector"]), []).append(row["vector"])
    projections = {}
    for length, rows in learnt.items():
        matrix = np.array(rows, float)
        projections[length] = learn_rotation(matrix / np.linalg.norm(matrix, axis=1)[:, None])
    coded = distinct.select("id", codes(projections, F.col("vector")).alias("code"), F.size("vector").alias("length"))
    keyed = saved(coded.select("id", "code", F.explode(table_keys(F.col("code"), F.col("length"))).alias("key")))

    def verified(pairs: DataFrame) -> DataFrame:
        both = (pairs.join(distinct.select(F.col("id").alias("a"), F.col("vector").alias("va")), "a")
                .join(distinct.select(F.col("id").alias("b"), F.col("vector").alias("vb")), "b"))
        return both.where(cosine(F.col("va"), F.col("vb")) >= threshold).select("a", "b")

    parts = saved(components_by_keys(
        keyed, lambda x, y: F.bit_count(x("code").bitwiseXOR(y("code"))) <= most_bits, verified))
    linked = count_links(distinct.join(parts, "id"), threshold)
    classes = (distinct.join(parts, "id", "left").join(linked, "id", "left")
               .select("vector", F.coalesce("linked", "copies").alias("linked"),
                       F.coalesce("component", "id").alias("component_id")))
    return (df.select(id_col, F.col(vector_col).alias("vector")).join(classes, "vector", "left")
            .select(id_col, F.coalesce(F.col("linked") - 1, F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", id_col).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(False))))
