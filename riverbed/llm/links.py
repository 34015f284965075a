"""Connected components of links, and of links found through shared keys."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbed.llm.storage import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every id in `edges` (a, b); component is the smallest id that links reach.

    Every id is in turn linked to the smallest neighbour of its larger neighbours and of its smaller
    ones (large-star and small-star), until nothing changes. Chains shrink by halves, each step is
    made of joins and grouped minima, and the links of a step are written to shared storage.
    """
    def summary(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    # a > b throughout.
    pairs = saved(edges.where(F.col("a") != F.col("b"))
                  .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = summary(pairs)
    while before[0]:
        both = pairs.union(pairs.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = (both.where(F.col("b") > F.col("a")).join(smallest, "a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(lowest, "a").where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(lowest.select("a", F.col("m").alias("b"))).distinct())
        pairs = saved(small)
        after = summary(pairs)
        if after == before:
            break
        before = after
    return (pairs.select(F.col("a").alias("id"), F.col("b").alias("component"))
            .union(pairs.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()))


Side = Callable[[str], Column]


def components_by_keys(rows: DataFrame, possible: Callable[[Side, Side], Column],
                       verify: Callable[[DataFrame], DataFrame], traits: DataFrame | None = None) -> DataFrame:
    """(id, component) of the links among ids that share a key.

    `rows` is a written table of key and id. `possible` is a cheap necessary condition for a link; it
    gets two functions from column name to column. The columns it compares are in `rows` or, if they
    are too wide to repeat for every key, in `traits`, with one row for each id. `verify` takes pairs
    (a, b) and returns those that are links.

    A large group of copies shares its keys, so pairs are tried in two steps: first each row against
    the smallest id with its key, which joins most groups with one pair per row; then only rows of
    one key that are still in different components, each pair once. No link between components is
    lost, and groups are not expanded into all their pairs.
    """
    def side(name: str) -> Side:
        return lambda column: F.col(f"{name}.{column}")

    fits = possible(side("x"), side("y"))
    larger = F.col("x.id") > F.col("y.id")
    ids = [F.col("x.id").alias("a"), F.col("y.id").alias("b")]
    first = (rows.groupBy("key").agg(F.min("id").alias("_first"), F.count("*").alias("_rows"),
                                     *[F.min_by(c, "id").alias(c) for c in rows.columns if c not in ("key", "id")])
             .where("_rows > 1").drop("_rows").withColumnRenamed("_first", "id"))
    pairs = (rows.alias("x").join(first.alias("y"), "key").where(larger if traits else larger & fits)
             .select(*ids).distinct())
    if traits:
        pairs = (pairs.join(traits.alias("x"), F.col("a") == F.col("x.id"))
                 .join(traits.alias("y"), F.col("b") == F.col("y.id")).where(fits).select("a", "b"))
    links = verify(saved(pairs))
    parts = saved(connected_components(links))
    placed = rows.join(parts, "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = (placed.groupBy("key").agg(F.min("component").alias("_low"), F.max("component").alias("_high"))
             .where("_low < _high").select("key"))
    placed = placed.join(mixed, "key")
    placed = saved(placed.join(traits, "id") if traits else placed)
    rest = (placed.alias("x").join(placed.alias("y"), "key")
            .where(larger & (F.col("x.component") != F.col("y.component")) & fits).select(*ids).distinct())
    return connected_components(parts.select(F.col("id").alias("a"), F.col("component").alias("b"))
                                .union(verify(saved(rest))))
